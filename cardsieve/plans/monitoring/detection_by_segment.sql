WITH segments AS (
    SELECT
        IF(isnan(score), NULL, score) AS score,
        CAST(amount AS DECIMAL(28, 2)) AS amount,
        is_fraud,
        unnest(['card_type', 'entry_type', 'mcc', 'city', 'age_band']) AS dimension,
        unnest([card_type, entry_type, mcc, city, CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR)]) AS segment
    FROM scored_transactions
    LEFT JOIN (
        SELECT DISTINCT transaction_id, customer_id, card_type, entry_type, mcc FROM daily_transactions
    ) USING (transaction_id)
    LEFT JOIN cardholders USING (customer_id)
)
SELECT
    dimension,
    segment,
    threshold,
    count(*) AS tx_count,
    count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
    count(*) FILTER (WHERE score > threshold) AS flagged_count,
    count(*) FILTER (WHERE score > threshold AND is_fraud = 1) AS detected_count,
    coalesce(detected_count / nullif(fraud_count, 0), 0) AS fraud_detection_rate,
    coalesce(
        sum(amount) FILTER (WHERE score > threshold AND is_fraud = 1) / nullif(sum(amount) FILTER (WHERE is_fraud = 1), 0), 0
    ) AS fraud_value_detection_rate,
    coalesce(detected_count / nullif(count(is_fraud) FILTER (WHERE score > threshold), 0), 0) AS precision_rate,
    coalesce(
        count(*) FILTER (WHERE score > threshold AND is_fraud = 0) / nullif(count(*) FILTER (WHERE is_fraud = 0), 0), 0
    ) AS genuine_decline_rate
FROM (SELECT *, unnest([900, 850, 800, 750, 700]) AS threshold FROM segments)
GROUP BY dimension, segment, threshold
