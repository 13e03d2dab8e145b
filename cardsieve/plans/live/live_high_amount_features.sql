SELECT transaction_id, ts, amount, merchant_id, channel, is_fraud, IF(amount > 500, 1, 0) AS high_amount
FROM web_transactions
