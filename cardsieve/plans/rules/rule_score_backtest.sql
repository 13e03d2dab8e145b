WITH levels AS (
    SELECT
        4 + IF(merchant_id IN (101, 202, 303), 5, 0) + IF(amount > 800, 2, 0) + IF(channel = 'online', 1, 0)
            + IF(country = 'US', 2, 0) + IF(customer_segment = 'vip', 1, 0) AS risk_points,
        count(*) AS tx_count,
        count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
    FROM web_transactions
    WHERE is_fraud IS NOT NULL
    GROUP BY risk_points
)
SELECT
    *,
    fraud_count / tx_count AS fraud_rate,
    CAST(sum(tx_count) OVER from_top AS BIGINT) AS flagged_count,
    coalesce(sum(fraud_count) OVER from_top / nullif(sum(fraud_count) OVER (), 0), 0) AS fraud_detection_rate
FROM levels
WINDOW from_top AS (ORDER BY risk_points DESC)
