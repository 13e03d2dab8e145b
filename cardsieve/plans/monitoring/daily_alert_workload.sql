WITH scores AS (
    SELECT
        CAST(make_timestamp(epoch_us(ts)) AS DATE) AS alert_date,
        transaction_id,
        coalesce(IF(isnan(score), NULL, score), -1) AS score,
        CAST(amount AS DECIMAL(28, 2)) AS amount,
        is_fraud
    FROM scored_transactions
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(alert_date), max(alert_date), INTERVAL 1 DAY)) AS DATE) AS alert_date
    FROM scores
)
SELECT
    alert_date,
    threshold,
    count(transaction_id) AS tx_count,
    count(*) FILTER (WHERE score > threshold) AS alert_count,
    count(*) FILTER (WHERE score > threshold AND is_fraud = 1) AS true_alerts,
    count(*) FILTER (WHERE score > threshold AND is_fraud = 0) AS false_alerts,
    CAST(coalesce(sum(amount) FILTER (WHERE score > threshold AND is_fraud = 1), 0) AS DOUBLE) AS caught_value,
    CAST(coalesce(sum(amount) FILTER (WHERE score <= threshold AND is_fraud = 1), 0) AS DOUBLE) AS missed_value
FROM (SELECT alert_date, unnest([900, 850, 800, 750, 700]) AS threshold FROM calendar)
LEFT JOIN scores USING (alert_date)
GROUP BY alert_date, threshold
