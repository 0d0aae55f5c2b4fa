WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT serial, place,
           list(word) OVER (PARTITION BY serial ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT serial, count(DISTINCT place + step) AS repeated
    FROM (FROM windows WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY serial, run) > 1),
         range(5) AS steps(step)
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 4 * n_symbols <= n_words
           AND n_dup_lines <= greatest(0.3::DOUBLE * len(lines), 2)
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words
           AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
           AND 2 * len(regexp_extract_all(body, '[0-9]')) <= word_chars AS kept
FROM texts LEFT JOIN repeats USING (serial)
