WITH scores AS (
    SELECT * REPLACE (IF(isnan(score), NULL, score) AS score) FROM scored_transactions
),
totals AS (
    SELECT
        threshold,
        (SELECT count(*) FROM scores) AS total_count,
        count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
        count(*) FILTER (WHERE is_fraud = 1 AND score < 500) AS missed_count,
        count(*) FILTER (WHERE score > threshold) AS flagged_count,
        count(*) FILTER (WHERE is_fraud = 1 AND score > threshold) AS detected_count,
        sum(CAST(amount AS DECIMAL(28, 2))) FILTER (WHERE is_fraud = 1) AS fraud_value,
        sum(CAST(amount AS DECIMAL(28, 2))) FILTER (WHERE is_fraud = 1 AND score > threshold) AS caught_value
    FROM (SELECT unnest([900, 850, 800, 750, 700]) AS threshold)
    LEFT JOIN scores ON true
    GROUP BY threshold
)
SELECT
    threshold,
    flagged_count,
    coalesce(detected_count / nullif(fraud_count, 0), 0) AS fraud_detection_rate,
    coalesce(caught_value / nullif(fraud_value, 0), 0) AS fraud_value_detection_rate,
    total_count,
    fraud_count,
    missed_count
FROM totals
