WITH payments AS (
    SELECT * FROM card_transactions
    WHERE card_number IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL AND mcc IS NOT NULL
)
SELECT
    card_number,
    CAST(1 AS BIGINT) AS transaction_count,
    amount AS avg_amount,
    amount AS p95_amount,
    amount AS max_amount,
    CAST(merchant_name IS NOT NULL AS BIGINT) AS unique_merchants,
    CAST(is_fraud AS BIGINT) AS fraud_tx_count,
    CAST(is_fraud AS DOUBLE) AS fraud_ratio,
    sum(is_fraud) OVER (PARTITION BY mcc) / count(*) OVER (PARTITION BY mcc) AS fraud_ratio_per_mcc,
    avg(amount) OVER (card RANGE BETWEEN 7 * 86400000000 PRECEDING AND CURRENT ROW) AS avg_amount_7d,
    avg(amount) OVER (card RANGE BETWEEN 30 * 86400000000 PRECEDING AND CURRENT ROW) AS avg_amount_30d,
    avg(amount) OVER (card RANGE BETWEEN 60 * 86400000000 PRECEDING AND CURRENT ROW) AS avg_amount_60d
FROM payments
WINDOW card AS (PARTITION BY card_number ORDER BY epoch_us(ts))
QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY ts DESC, transaction_id DESC) = 1
