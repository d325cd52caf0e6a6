WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), windows AS (
    SELECT *, list(word) OVER ahead AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), sourced AS (
    SELECT doc_id, place, word,
           CASE WHEN len(run) = 13 THEN nullif(min(doc_id) OVER (PARTITION BY run), doc_id) END AS earlier
    FROM windows
), judged AS (
    SELECT doc_id, place, word, min(earlier) OVER behind AS source_id
    FROM sourced
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
), spans AS (
    SELECT doc_id, {'start': min(place), 'end': max(place) + 1, 'source_id': min(source_id)} AS span
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS island
        FROM judged WHERE source_id IS NOT NULL
    )
    GROUP BY doc_id, island
), kept AS (
    SELECT doc_id, count(source_id) AS removed,
           string_agg(word, ' ' ORDER BY place) FILTER (source_id IS NULL) AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(removed, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256, coalesce(listed, []) AS repeats
FROM texts
LEFT JOIN kept USING (doc_id)
LEFT JOIN (SELECT doc_id, list(span ORDER BY span) AS listed FROM spans GROUP BY doc_id) USING (doc_id)
