WITH scores AS (
    SELECT * REPLACE (IF(isnan(score), NULL, score) AS score) FROM scored_transactions
)
SELECT
    count(*) AS total_count,
    count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
    count(*) FILTER (WHERE is_fraud IS DISTINCT FROM 1) AS genuine_count,
    count(score) AS scored_count,
    count(*) FILTER (WHERE is_fraud = 1 AND score < 500) AS missed_count
FROM scores
