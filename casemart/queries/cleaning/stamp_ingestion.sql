SELECT upload_id, object_key, '2026-06-01T03:00:00.250000+00:00' AS _ingested_at,
       file_name AS _source_file
FROM $file_basename
