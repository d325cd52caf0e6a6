SELECT case_id, _ingested_at, $stamp_instant AS ingested_at FROM raw_cases
