WITH records AS (
    SELECT
        line_id,
        feed,
        regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^,"]*),)*') AS closed,
        [
            nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS fields
    FROM feed_lines
    WHERE feed = 'score_csv' AND raw_line <> ''
        AND NOT regexp_matches(raw_line, '^(transaction_id|"transaction_id")(,|$)')
),
scores AS (
    SELECT
        CASE WHEN regexp_full_match(fields[2], '[-+0-9.eE]+') AND isfinite(TRY_CAST(fields[2] AS DOUBLE))
            THEN TRY_CAST(fields[2] AS DOUBLE) END AS score,
        CASE WHEN regexp_full_match(fields[3], '[-+0-9.eE]+') AND isfinite(TRY_CAST(fields[3] AS DOUBLE))
            THEN TRY_CAST(fields[3] AS DOUBLE) END AS amount,
        CAST(fields[4] = '1' AS INTEGER) AS is_fraud
    FROM records
    WHERE closed AND len(fields) = 5
),
totals AS (
    SELECT
        threshold,
        (SELECT count(*) FROM scores) AS total_count,
        count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
        count(*) FILTER (WHERE is_fraud = 1 AND score < 500) AS missed_count,
        count(*) FILTER (WHERE score > threshold) AS flagged_count,
        count(*) FILTER (WHERE is_fraud = 1 AND score > threshold) AS detected_count,
        sum(CAST(amount AS DECIMAL(28, 2))) FILTER (WHERE is_fraud = 1) AS fraud_value,
        sum(CAST(amount AS DECIMAL(28, 2))) FILTER (WHERE is_fraud = 1 AND score > threshold) AS caught_value
    FROM (SELECT unnest([900, 850, 800, 750, 700]) AS threshold)
    LEFT JOIN scores ON true
    GROUP BY threshold
)
SELECT
    threshold,
    flagged_count,
    coalesce(detected_count / nullif(fraud_count, 0), 0) AS fraud_detection_rate,
    coalesce(caught_value / nullif(fraud_value, 0), 0) AS fraud_value_detection_rate,
    total_count,
    fraud_count,
    missed_count
FROM totals
