WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS phrase
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeated AS (
    SELECT row_no, place FROM windows WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n_covered
    FROM repeated, range(5) steps(step) GROUP BY row_no
), counts AS (
    SELECT *, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND length(array_to_string(lines, '')) - length(array_to_string(list_distinct(lines), ''))
            <= 2e-1 * length(body)
        AND len([p FOR p IN list_zip(words, words[2:]) IF p[1] = p[2]]) <= 4e-1 * n_words
        AND list_max(map_values(list_aggregate(words, 'histogram'))) <= greatest(3e-1 * n_words, 10)
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND n_symbols <= 1e-1 * n_words
        AND len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) <= 45e-2 * n_words
        AND len([w FOR w IN words IF regexp_matches(w, '\p{Lu}')
            AND NOT regexp_matches(w, '\p{Ll}')]) <= 5e-1 * n_words
        AND len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')])
            <= greatest(3e-1 * len(lines), 1)
        AND length(body) - length(replace(body, chr(65533), '')) <= 1e-2 * length(body) AS kept
FROM counts
