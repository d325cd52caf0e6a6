WITH latest AS (
    SELECT bucket, landing_files.object_key, upload_id
    FROM landing_files JOIN $judged_uploads USING (upload_id)
    WHERE verdict = 'accepted'
    QUALIFY row_number() OVER (
        PARTITION BY bucket, landing_files.object_key
        ORDER BY landing_files.uploaded_at DESC, upload_id DESC
    ) = 1
)
SELECT * EXCLUDE (upload_id, _ingested_at) FROM latest JOIN $loaded_records USING (upload_id)
