WITH payments AS (
    SELECT * FROM card_transactions
    WHERE card_number IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL AND mcc IS NOT NULL
)
SELECT
    transaction_id,
    is_fraud,
    count(*) OVER card AS prior_count,
    avg(amount) OVER card AS prior_avg_amount,
    max(amount) OVER card AS prior_max_amount,
    avg(is_fraud) OVER card AS prior_fraud_ratio,
    avg(amount) OVER card_month AS prior_avg_amount_30d,
    sum(is_fraud) OVER category / count(*) OVER category AS prior_fraud_ratio_per_mcc
FROM payments
WINDOW
    card AS (PARTITION BY card_number ORDER BY epoch_us(ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    card_month AS (
        PARTITION BY card_number ORDER BY epoch_us(ts) RANGE BETWEEN 30 * 86400000000 PRECEDING AND 1 PRECEDING
    ),
    category AS (PARTITION BY mcc ORDER BY epoch_us(ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY is_fraud IS NOT NULL
