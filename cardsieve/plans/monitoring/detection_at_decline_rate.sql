WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, transaction_id, ts) <= count(*) OVER () // 20 AS declined
    FROM scored_transactions
    WHERE NOT isnan(score)
),
totals AS (
    SELECT
        count(*) AS scored_count,
        count(*) FILTER (WHERE declined) AS declined_count,
        min(score) FILTER (WHERE declined) AS cutoff_score,
        count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
        count(*) FILTER (WHERE is_fraud = 1 AND declined) AS detected_count,
        sum(CAST(amount AS DECIMAL(28, 2))) FILTER (WHERE is_fraud = 1) AS fraud_value,
        sum(CAST(amount AS DECIMAL(28, 2))) FILTER (WHERE is_fraud = 1 AND declined) AS caught_value
    FROM ranked
)
SELECT
    * EXCLUDE (fraud_value, caught_value),
    coalesce(detected_count / nullif(fraud_count, 0), 0) AS fraud_detection_rate,
    coalesce(caught_value / nullif(fraud_value, 0), 0) AS fraud_value_detection_rate
FROM totals
