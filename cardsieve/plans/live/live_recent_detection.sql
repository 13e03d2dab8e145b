WITH recent AS (
    SELECT is_fraud, IF(isnan(score), NULL, score) AS score, CAST(amount AS DECIMAL(28, 2)) AS amount
    FROM scored_transactions
    ORDER BY ts DESC, transaction_id DESC
    LIMIT 1000
),
totals AS (
    SELECT
        count(*) AS total_count,
        count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
        count(*) FILTER (WHERE is_fraud = 1 AND score > 800) AS detected_count,
        sum(amount) FILTER (WHERE is_fraud = 1) AS fraud_value,
        sum(amount) FILTER (WHERE is_fraud = 1 AND score > 800) AS caught_value
    FROM recent
)
SELECT
    total_count,
    fraud_count,
    detected_count,
    CAST(coalesce(caught_value, 0) AS DOUBLE) AS detected_value,
    coalesce(detected_count / nullif(fraud_count, 0), 0) AS fraud_detection_rate,
    coalesce(caught_value / nullif(fraud_value, 0), 0) AS fraud_value_detection_rate
FROM totals
