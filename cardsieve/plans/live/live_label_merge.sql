WITH winners AS (
    SELECT * FROM label_updates
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY label_day DESC, update_id DESC) = 1
)
SELECT
    transaction_id,
    amount,
    CASE WHEN update_id IS NULL THEN payment.is_fraud ELSE winners.is_fraud END AS is_fraud,
    label_day,
    update_id
FROM daily_transactions AS payment
LEFT JOIN winners USING (transaction_id)
