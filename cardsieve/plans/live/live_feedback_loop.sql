WITH newest AS (
    SELECT transaction_id, update_id, is_fraud AS reported
    FROM label_updates
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY label_day DESC, update_id DESC) = 1
),
labelled AS (
    SELECT
        CAST(ts AS DATE) AS score_date,
        CAST(amount AS DECIMAL(28, 2)) AS amount,
        score > 800 AND NOT isnan(score) AS alert,
        is_fraud = 1 AS own,
        IF(update_id IS NULL, own, reported) AS label
    FROM scored_transactions
    LEFT JOIN newest USING (transaction_id)
)
SELECT
    score_date,
    count(*) AS tx_count,
    count(*) FILTER (WHERE label IS DISTINCT FROM own) AS relabelled_count,
    count(*) FILTER (WHERE label) AS fraud_count,
    count(*) FILTER (WHERE alert) AS alert_count,
    count(*) FILTER (WHERE alert AND label) AS true_alerts,
    count(*) FILTER (WHERE alert AND NOT label) AS false_alerts,
    coalesce(true_alerts / nullif(fraud_count, 0), 0) AS fraud_detection_rate,
    coalesce(
        sum(amount) FILTER (WHERE alert AND label) / nullif(sum(amount) FILTER (WHERE label), 0), 0
    ) AS fraud_value_detection_rate
FROM labelled
GROUP BY score_date
