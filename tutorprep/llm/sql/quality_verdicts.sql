WITH windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM ${document_words})
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
repeated AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 5))
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
),
lined AS (
    SELECT *, [line FOR line IN string_split(body, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM ${document_words}
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND 100 * (strlen(array_to_string(lines, ''))
                      - strlen(array_to_string(list_distinct(lines), ''))) <= 20 * strlen(body)
           AND 100 * n_symbols <= 4 * strlen(body)
           AND 100 * len(regexp_extract_all(body, '[A-Z]')) <= 30 * strlen(body)
           AND 100 * len(regexp_extract_all(body, '[0-9]')) <= 50 * strlen(body)
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM lined
LEFT JOIN (SELECT doc_id, count(*) AS n_repeated FROM repeated GROUP BY doc_id) USING (doc_id)
