WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, place, word, lead(word, 1) OVER in_text AS second,
           lead(word, 2) OVER in_text AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
        FROM windows
        WHERE third IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
    )
    GROUP BY doc_id
),
lines AS (
    SELECT *
    FROM (
        SELECT doc_id, source, md5(text) AS digest,
               unnest(string_split(regexp_replace(lower(text), '[^\p{L}\p{M}\n]', '', 'g'), chr(10))) AS line
        FROM texts
    )
    WHERE line <> ''
),
removals AS (
    SELECT doc_id, count(*) FILTER (is_boilerplate) AS n_removed_lines,
           2 * sum(length(line) * is_boilerplate::INT) > sum(length(line)) AS depleted
    FROM (
        SELECT doc_id, line,
               count(DISTINCT digest) OVER (PARTITION BY source, line)
                   > greatest(5, 0.01 * count(DISTINCT digest) OVER (PARTITION BY source)) AS is_boilerplate
        FROM lines
    )
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS worded,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines, coalesce(depleted, false) AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN removals USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(worded) - len(list_distinct(worded)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND NOT depleted AS kept, n_removed_lines, depleted
FROM measured
