-- The counts and the fixed rule only: the verdict of the adaptive rules is left out.
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS place,
            unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
        FROM split
    )
    WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, one, two, three) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS repeats
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
