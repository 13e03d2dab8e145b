WITH ranked AS (
    SELECT is_fraud, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mean_rank
    FROM scored_transactions
    WHERE is_fraud IS NOT NULL AND NOT isnan(score)
),
totals AS (
    SELECT
        count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
        count(*) FILTER (WHERE is_fraud = 0) AS genuine_count,
        sum(mean_rank) FILTER (WHERE is_fraud = 1) AS fraud_ranks
    FROM ranked
)
SELECT
    fraud_count,
    genuine_count,
    (fraud_ranks - fraud_count * (fraud_count + 1) / 2) / nullif(fraud_count * genuine_count, 0) AS roc_auc
FROM totals
