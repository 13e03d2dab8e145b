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
    WHERE feed = 'card_csv' AND raw_line <> ''
        AND NOT regexp_matches(raw_line, '^(transaction_id|"transaction_id")(,|$)')
),
checked AS (
    SELECT line_id, CASE WHEN closed AND len(fields) = 19 THEN fields END AS fields FROM records
),
typed AS (
    SELECT
        line_id,
        fields IS NULL AS malformed,
        CASE WHEN regexp_full_match(fields[1], '[-+]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS transaction_id,
        CASE WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?')
            THEN TRY_CAST(rtrim(fields[2], 'Z') || 'Z' AS TIMESTAMPTZ) END AS ts,
        CASE WHEN regexp_full_match(fields[3], '[-+0-9.eE]+') AND isfinite(TRY_CAST(fields[3] AS DOUBLE))
            THEN TRY_CAST(fields[3] AS DOUBLE) END AS amount,
        fields[5] AS mcc,
        fields[6] AS merchant_name,
        fields[9] AS auth_code,
        fields[10] AS card_number,
        CASE WHEN regexp_full_match(fields[17], '[-+]?[0-9]+') THEN TRY_CAST(fields[17] AS INTEGER) END AS is_fraud,
        fields[19] AS lat_lon
    FROM checked
)
SELECT
    line_id,
    CASE
        WHEN malformed THEN 'malformed'
        WHEN card_number IS NULL OR amount IS NULL OR ts IS NULL OR mcc IS NULL THEN 'incomplete'
        ELSE 'ok'
    END AS status,
    * EXCLUDE (line_id, malformed)
FROM typed
