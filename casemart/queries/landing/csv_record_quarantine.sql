SELECT upload_id, record_no,
       CASE WHEN unfinished THEN 'open_quote' WHEN len(fields) > len(header) THEN 'long_record' END
           AS reason,
       len(fields)::INT AS field_count,
       len(header)::INT AS header_fields,
       count(*) FILTER (reason IS NULL) OVER (PARTITION BY upload_id) AS loaded_records
FROM $judged_uploads JOIN $csv_records USING (upload_id)
WHERE verdict IN ('open_quote', 'long_record') AND record_no > 0
QUALIFY reason IS NOT NULL
