WITH found AS (
    SELECT upload_id, arg_min(fields, record_no) AS header,
           bool_or(unfinished) AS unfinished, max(len(fields)) AS width
    FROM $csv_records
    GROUP BY upload_id
)
SELECT upload_id, object_key, uploaded_at, header,
       CASE WHEN NOT ends_with(object_key, '.csv') THEN 'not_csv'
            WHEN try(decode(content)) IS NULL THEN 'bad_encoding'
            WHEN header IS NULL THEN 'empty'
            WHEN NOT list_contains(header, 'tipo_manifestacao') THEN 'no_type'
            WHEN unfinished THEN 'open_quote'
            WHEN width > len(header) THEN 'long_record'
            ELSE 'accepted'
       END AS verdict,
       CASE WHEN verdict = 'accepted' THEN list_has_all(
           header, ['assunto', 'nome_orgao', 'prompt_safety_issues', 'response_safety_issues']
       ) END AS star_ready
FROM landing_files LEFT JOIN found USING (upload_id)
