WITH winners AS (
    SELECT * FROM label_updates
    WHERE label_day = 30
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY update_id DESC) = 1
)
SELECT
    transaction_id, transaction_date, amount, card_type, merchant,
    CASE WHEN update_id IS NULL THEN payment.is_fraud ELSE winners.is_fraud END AS is_fraud,
    update_id IS NOT NULL AS "matched"
FROM daily_transactions AS payment
LEFT JOIN winners USING (transaction_id)
