-- The raw rows of all accepted uploads, each stamped with its own upload's time.
SELECT * EXCLUDE (stamp) REPLACE (stamp AS _ingested_at)
FROM $raw_stage JOIN $iso_utc_stamp USING (upload_id)
