WITH reported AS (
    SELECT transaction_id, version, is_fraud, label_day // 30 AS label_version
    FROM label_updates
    JOIN (VALUES (1), (2), (3)) AS merges (version) ON label_day <= 30 * version
    WHERE label_day IN (30, 60, 90)
    QUALIFY row_number() OVER (PARTITION BY transaction_id, version ORDER BY label_day DESC, update_id DESC) = 1
),
versions AS (
    SELECT
        payment.* EXCLUDE (is_fraud),
        payment.is_fraud AS first_label,
        CASE WHEN label_version IS NULL THEN payment.is_fraud ELSE reported.is_fraud END AS is_fraud,
        coalesce(label_version, 0) AS label_version
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS version FROM daily_transactions) AS payment
    LEFT JOIN reported USING (transaction_id, version)
),
frauds AS (
    SELECT version, transaction_id, IF(isnan(score), NULL, score) AS score, CAST(amount AS DECIMAL(28, 2)) AS amount
    FROM scored_transactions
    JOIN (SELECT DISTINCT version, transaction_id FROM versions WHERE is_fraud) USING (transaction_id)
),
totals AS (
    SELECT
        version,
        threshold,
        count(transaction_id) AS fraud_count,
        count(*) FILTER (WHERE score > threshold) AS detected_count,
        sum(amount) AS fraud_value,
        sum(amount) FILTER (WHERE score > threshold) AS detected_value
    FROM (SELECT version, unnest([900, 850, 800, 750, 700]) AS threshold FROM (VALUES (0), (1), (2), (3)) AS numbers (version))
    LEFT JOIN frauds USING (version)
    GROUP BY version, threshold
)
SELECT
    version,
    threshold,
    fraud_count,
    detected_count,
    coalesce(detected_count / nullif(fraud_count, 0), 0) AS fraud_detection_rate,
    coalesce(detected_value / nullif(fraud_value, 0), 0) AS fraud_value_detection_rate
FROM totals
