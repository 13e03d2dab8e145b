WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, width,
        unnest([array_to_string(words[start:start + width - 1], ' ') FOR start IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, least(len(words), 13) AS width FROM worded WHERE kind = 'item' AND len(words) > 0)
),
words AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded WHERE kind = 'document'
),
runs AS (
    SELECT doc_id, start, width, array_to_string(ahead[:width], ' ') AS run
    FROM (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
        FROM words
    )
    JOIN (SELECT DISTINCT width FROM windows) ON len(ahead) >= width
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (width, run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id
WHERE kind = 'document'
