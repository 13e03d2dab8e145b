WITH scores AS (
    SELECT score, is_fraud, is_fraud * CAST(amount AS DECIMAL(28, 2)) AS fraud_value
    FROM scored_transactions
    WHERE is_fraud IS NOT NULL AND NOT isnan(score)
)
SELECT DISTINCT
    score AS threshold,
    count(*) OVER above AS flagged_count,
    CAST(coalesce(sum(is_fraud) OVER above, 0) AS BIGINT) AS detected_count,
    coalesce(avg(is_fraud) OVER above, 0) AS precision_rate,
    coalesce(sum(is_fraud) OVER above / nullif(sum(is_fraud) OVER (), 0), 0) AS recall_rate,
    coalesce(sum(fraud_value) OVER above / nullif(sum(fraud_value) OVER (), 0), 0) AS fraud_value_detection_rate
FROM scores
WINDOW above AS (ORDER BY score DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
