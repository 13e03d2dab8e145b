SELECT
    transaction_id, ts, merchant_id, amount, channel, currency, is_fraud,
    customer_id, merchant_category, country, device_type, card_type, customer_segment
FROM web_transactions
