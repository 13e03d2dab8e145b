SELECT transaction_id, amount, card_type, merchant, is_fraud FROM daily_transactions ORDER BY transaction_id LIMIT 10
