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
counts AS (
    SELECT version, count(transaction_id) AS total_count, count(*) FILTER (WHERE is_fraud) AS fraud_count
    FROM (VALUES (0), (1), (2), (3)) AS numbers (version)
    LEFT JOIN versions USING (version)
    GROUP BY version
)
SELECT
    version,
    30 * version AS label_day,
    total_count,
    fraud_count,
    coalesce(round_even(10000 * fraud_count / nullif(total_count, 0), 0) / 100, 0) AS pct_fraud_known
FROM counts
