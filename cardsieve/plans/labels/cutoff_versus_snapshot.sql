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
choices (view_name, version, cut_off) AS (
    VALUES ('latest_until_cutoff', 3, true), ('version_0_until_cutoff', 0, true), ('version_0', 0, false)
)
SELECT
    view_name,
    count(transaction_id) AS row_count,
    count(transaction_id) FILTER (WHERE is_fraud) AS fraud_count,
    count(transaction_id) FILTER (WHERE is_fraud IS NULL) AS unlabelled_count,
    coalesce(CAST(sum(CAST(amount AS DECIMAL(28, 2))) FILTER (WHERE is_fraud) AS DOUBLE), 0) AS fraud_amount
FROM choices
LEFT JOIN versions
    ON versions.version = choices.version AND (NOT cut_off OR transaction_date <= DATE '2025-01-31')
GROUP BY view_name
