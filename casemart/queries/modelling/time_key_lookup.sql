WITH cases AS (FROM $timed_cases)
SELECT case_id, ingested_at, sk_tempo FROM $keyed_rows
