-- The raw rows of all accepted uploads, numbered within each, under one run's stamp.
WITH loaded AS (
    SELECT scanned.*,
           '2026-06-01T03:00:00.250000+00:00' AS _ingested_at,
           string_split(object_key, '/')[-1] AS _source_file,
           header
    FROM $csv_scan AS scanned JOIN $judged_uploads USING (upload_id)
)
SELECT * EXCLUDE (header) REPLACE (
    CASE WHEN 'prompt_safety_issues' IN header THEN prompt_safety_issues_clean END
        AS prompt_safety_issues_clean,
    CASE WHEN 'response_safety_issues' IN header THEN response_safety_issues_clean END
        AS response_safety_issues_clean
)
FROM $labelled_rows
