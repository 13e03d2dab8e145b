WITH parsed AS (
    SELECT line_id, CASE WHEN json_valid(raw_line) THEN CAST(raw_line AS JSON) END AS body
    FROM feed_lines
    WHERE feed = 'web_json' AND raw_line <> ''
),
judged AS (
    SELECT
        *,
        CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (body ->> 'transaction_id') IS NULL
                OR json_type(body, 'amount') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                OR json_type(body, 'merchant_id') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                OR json_type(body, 'fraud') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                OR ((body ->> 'merchant_id') IS NOT NULL AND TRY_CAST(body ->> 'merchant_id' AS BIGINT) IS NULL)
                OR ((body ->> 'fraud') IS NOT NULL AND TRY_CAST(body ->> 'fraud' AS INTEGER) IS NULL)
                THEN 'invalid'
            ELSE 'ok'
        END AS status
    FROM parsed
),
landed AS (
    SELECT line_id, status, CASE WHEN status = 'ok' THEN body END AS body FROM judged
)
SELECT
    line_id,
    status,
    body ->> 'transaction_id' AS transaction_id,
    CASE WHEN regexp_full_match(body ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?')
        THEN TRY_CAST(rtrim(body ->> 'timestamp', 'Z') || 'Z' AS TIMESTAMPTZ) END AS ts,
    CAST(body ->> 'merchant_id' AS BIGINT) AS merchant_id,
    CAST(body ->> 'amount' AS DOUBLE) AS amount,
    body ->> 'channel' AS channel,
    body ->> 'currency' AS currency,
    CAST(body ->> 'fraud' AS INTEGER) AS is_fraud,
    body ->> 'customer_id' AS customer_id,
    body ->> 'merchant_category' AS merchant_category,
    body ->> 'country' AS country,
    body ->> 'device_type' AS device_type,
    body ->> 'card_type' AS card_type,
    body ->> 'customer_segment' AS customer_segment
FROM landed
