SELECT
    transaction_id,
    amount,
    is_fraud AS was_fraud,
    transaction_id IN (SELECT transaction_id FROM label_updates WHERE is_fraud) AS is_fraud
FROM daily_transactions
