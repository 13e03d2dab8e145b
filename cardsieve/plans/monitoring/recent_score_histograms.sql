WITH ranked AS (
    SELECT score, row_number() OVER (ORDER BY ts DESC, transaction_id DESC) AS recency FROM scored_transactions
),
scores AS (
    SELECT window_size, score
    FROM ranked
    JOIN (VALUES (1000), (200)) AS sizes (window_size) ON recency <= window_size
    WHERE NOT isnan(score)
),
bins AS (
    SELECT
        window_size,
        min(score) - IF(min(score) = max(score), 0.5, 0) AS low,
        max(score) + IF(min(score) = max(score), 0.5, 0) AS high,
        CAST(unnest(range(1, 21)) AS INTEGER) AS bin_no
    FROM scores
    GROUP BY window_size
),
counts AS (
    SELECT window_size, least(1 + floor(20 * (score - low) / (high - low)), 20) AS bin_no, count(*) AS tx_count
    FROM scores
    JOIN (SELECT DISTINCT window_size, low, high FROM bins) USING (window_size)
    GROUP BY ALL
)
SELECT
    window_size,
    bins.bin_no,
    low + (bins.bin_no - 1) * (high - low) / 20 AS bin_low,
    low + bins.bin_no * (high - low) / 20 AS bin_high,
    coalesce(tx_count, 0) AS tx_count
FROM bins
LEFT JOIN counts USING (window_size, bin_no)
