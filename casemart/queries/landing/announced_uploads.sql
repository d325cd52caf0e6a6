-- Every element of every payload's Records that names a bucket and a key.
WITH parsed AS (
    SELECT payload, try(json_extract(payload, '$.Records[*]')) AS records
    FROM (SELECT DISTINCT payload FROM arrival_events)
),
elements AS (
    SELECT payload, len(records) AS elements, generate_subscripts(records, 1) AS place,
           unnest(records) AS record
    FROM parsed
),
named AS (
    SELECT payload, elements, place,
           record ->> '$.s3.bucket.name' AS bucket,
           record ->> '$.s3.object.key' AS event_key,
           record ->> '$.s3.object.sequencer' AS sequencer
    FROM elements
    WHERE json_type(record, '$.s3.bucket.name') = 'VARCHAR'
      AND json_type(record, '$.s3.object.key') = 'VARCHAR'
)
SELECT *, coalesce(
    CASE WHEN regexp_full_match(event_key, '([^%]|%[0-9A-Fa-f]{2})*')
         THEN try(url_decode(replace(event_key, '+', ' '))) END,
    event_key
) AS object_key
FROM named
WHERE bucket <> '' AND event_key <> ''
