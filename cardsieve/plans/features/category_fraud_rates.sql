WITH payments AS (
    SELECT * FROM card_transactions
    WHERE card_number IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL AND mcc IS NOT NULL
)
SELECT
    mcc,
    count(*) AS tx_count,
    CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
    sum(is_fraud) / count(*) AS fraud_ratio_per_mcc
FROM payments
GROUP BY mcc
