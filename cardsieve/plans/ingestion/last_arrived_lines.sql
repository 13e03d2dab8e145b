SELECT
    feed,
    CAST(row_number() OVER (PARTITION BY feed ORDER BY line_id DESC) AS INTEGER) AS recency,
    line_id,
    file_name,
    raw_line
FROM feed_lines
WHERE raw_line <> '' AND NOT starts_with(raw_line, 'transaction_id,')
QUALIFY recency <= 50
