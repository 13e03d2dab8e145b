WITH scores AS (
    SELECT score FROM scored_transactions WHERE NOT isnan(score)
),
bins AS (
    SELECT
        min(score) - IF(min(score) = max(score), 0.5, 0) AS low,
        max(score) + IF(min(score) = max(score), 0.5, 0) AS high,
        CAST(unnest(range(1, 51)) AS INTEGER) AS bin_no
    FROM scores
    HAVING count(*) > 0
),
counts AS (
    SELECT least(1 + floor(50 * (score - low) / (high - low)), 50) AS bin_no, count(*) AS tx_count
    FROM scores
    JOIN (SELECT DISTINCT low, high FROM bins) ON true
    GROUP BY ALL
)
SELECT
    bins.bin_no,
    low + (bins.bin_no - 1) * (high - low) / 50 AS bin_low,
    low + bins.bin_no * (high - low) / 50 AS bin_high,
    coalesce(tx_count, 0) AS tx_count
FROM bins
LEFT JOIN counts USING (bin_no)
