WITH scores AS (
    SELECT CAST(date_trunc('week', make_timestamp(epoch_us(ts))) AS DATE) AS week_start, score, is_fraud
    FROM scored_transactions
    WHERE is_fraud IS NOT NULL AND NOT isnan(score)
),
allowed AS (
    SELECT week_start, score
    FROM scores
    WHERE is_fraud = 0
    QUALIFY 20 * (rank() OVER (PARTITION BY week_start ORDER BY score DESC) - 1)
        <= count(*) OVER (PARTITION BY week_start)
),
weeks AS (
    SELECT week_start, min(score) AS threshold FROM allowed GROUP BY week_start
)
SELECT
    week_start,
    count(*) FILTER (WHERE is_fraud = 0) AS genuine_count,
    count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
    threshold,
    avg(IF(score > threshold, 1, 0)) FILTER (WHERE is_fraud = 0) AS genuine_decline_rate,
    coalesce(avg(IF(score > threshold, 1, 0)) FILTER (WHERE is_fraud = 1), 0) AS fraud_detection_rate,
    previous_threshold,
    avg(CAST(score > previous_threshold AS INTEGER)) FILTER (WHERE is_fraud = 0) AS previous_decline_rate
FROM scores
JOIN weeks USING (week_start)
LEFT JOIN (SELECT week_start + 7 AS week_start, threshold AS previous_threshold FROM weeks) USING (week_start)
GROUP BY week_start, threshold, previous_threshold
