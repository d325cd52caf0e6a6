WITH sizes AS (
    SELECT upload_id, count(*) AS records, count(*) FILTER (len(fields) < len(header)) AS short
    FROM $accepted_records
    GROUP BY upload_id
)
SELECT upload_id, verdict,
       CASE WHEN verdict = 'accepted' THEN coalesce(records, 0) END AS records,
       CASE WHEN verdict = 'accepted' THEN coalesce(short, 0) END AS short_records,
       star_ready
FROM $judged_uploads LEFT JOIN sizes USING (upload_id)
