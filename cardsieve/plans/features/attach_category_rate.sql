WITH payments AS (
    SELECT * FROM card_transactions
    WHERE card_number IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL AND mcc IS NOT NULL
)
SELECT
    transaction_id, card_number, mcc, amount, is_fraud,
    sum(is_fraud) OVER (PARTITION BY mcc) / count(*) OVER (PARTITION BY mcc) AS fraud_ratio_per_mcc
FROM payments
