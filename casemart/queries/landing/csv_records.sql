-- Every record of every UTF-8 upload, with its unquoted fields. The header is record 0.
WITH texts AS (
    SELECT upload_id, regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text
    FROM landing_files
),
split AS (
    SELECT upload_id, list_filter(
        regexp_extract_all(text, '("[^"]*("|\z))*[^,\r\n]*(,("[^"]*("|\z))*[^,\r\n]*)*'),
        lambda record: record <> ''
    ) AS records
    FROM texts
),
records AS (
    SELECT upload_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM split
)
SELECT upload_id, record_no,
       list_transform(
           regexp_extract_all(',' || record, ',(?:"(?:[^"]|"")*"?)?[^,]*'),
           lambda field: replace(regexp_extract(field, '^,"((?:[^"]|"")*)', 1), '""', '"')
                         || regexp_replace(field, '^,("([^"]|"")*"?)?', '')
       ) AS fields,
       regexp_full_match(record, '(("[^"]*")*([^",][^,]*)?,)*("[^"]*")*"[^"]*') AS unfinished
FROM records
