WITH scores AS (
    SELECT * REPLACE (IF(isnan(score), NULL, score) AS score) FROM scored_transactions
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, transaction_id DESC) AS INTEGER) AS recency, *
FROM scores
QUALIFY recency <= 50
