WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           string_split(body, chr(10)) AS all_lines,
           [line FOR line IN all_lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS words
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows
    WHERE len(words) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(texts.words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * n_dup_lines <= greatest(30 * len(lines), 100)
           AND 100 * len([p FOR p IN list_zip(texts.words, texts.words[2:]) IF p[1] = p[2]])
               <= 30 * n_words
           AND 100 * len([l FOR l IN lines IF regexp_matches(l, '^[ \t]*[-*•‣◦][ \t]')])
               <= greatest(90 * len(lines), 100)
           AND 100 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')])
               <= greatest(30 * len(lines), 100)
           AND 100 * len([w FOR w IN texts.words IF NOT regexp_matches(w, '\p{L}')])
               <= 30 * n_words AS kept
FROM texts LEFT JOIN covered USING (doc_id)
