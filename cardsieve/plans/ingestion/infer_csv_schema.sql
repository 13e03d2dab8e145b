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
    WHERE feed IN ('card_csv', 'score_csv') AND raw_line <> ''
        AND NOT regexp_matches(raw_line, '^(transaction_id|"transaction_id")(,|$)')
),
layouts (feed, header) AS (
    VALUES
        ('card_csv', [
            'transaction_id', 'timestamp', 'amount', 'currency', 'mcc', 'merchant_name', 'merchant_location',
            'entry_mode', 'auth_code', 'card_number', 'card_expiry', 'card_type', 'issuer_country', 'email',
            'ip_address', 'device_type', 'is_fraud', 'city', 'lat_lon'
        ]),
        ('score_csv', ['transaction_id', 'score', 'amount', 'is_fraud', 'timestamp'])
),
cells AS (
    SELECT feed, generate_subscripts(fields, 1) AS place, unnest(header) AS column_name, unnest(fields) AS cell
    FROM records JOIN layouts USING (feed)
    WHERE closed AND len(fields) = len(header)
),
classified AS (
    SELECT
        *,
        CASE
            WHEN cell IS NULL THEN 'empty'
            WHEN regexp_full_match(cell, '0[0-9]+') THEN 'code'
            WHEN regexp_full_match(cell, '-?[0-9]{1,18}') THEN 'integer'
            WHEN regexp_full_match(cell, '-?[0-9]+[.][0-9]+') THEN 'decimal'
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?')
                AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL THEN 'timestamp'
            ELSE 'text'
        END AS kind
    FROM cells
)
SELECT
    feed,
    CAST(place AS INTEGER) AS "position",
    column_name,
    CASE
        WHEN bool_and(kind = 'empty') THEN 'string'
        WHEN bool_and(kind IN ('empty', 'integer')) THEN 'bigint'
        WHEN bool_and(kind IN ('empty', 'integer', 'decimal')) THEN 'double'
        WHEN bool_and(kind IN ('empty', 'timestamp')) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (WHERE kind = 'empty') AS empty_count,
    count(*) FILTER (WHERE kind = 'code') AS code_count,
    count(*) FILTER (WHERE kind = 'integer') AS integer_count,
    count(*) FILTER (WHERE kind = 'decimal') AS decimal_count,
    count(*) FILTER (WHERE kind = 'timestamp') AS timestamp_count,
    count(*) FILTER (WHERE kind = 'text') AS text_count
FROM classified
GROUP BY feed, place, column_name
