SELECT case_id, _ingested_at, _source_file, '2026-06-01T03:05:00.500000+00:00' AS _transformed_at
FROM raw_cases
