WITH sent AS (
    SELECT bucket, regexp_extract(object_key, '^([^/]*)/', 1) AS sender,
           make_timestamp(epoch_us(uploaded_at)) AS sent_at, octet_length(content) AS bytes
    FROM landing_files
    WHERE ends_with(object_key, '.csv')
),
gaps AS (
    SELECT *, lag(sent_at) OVER (PARTITION BY bucket, sender ORDER BY sent_at) AS previous_at
    FROM sent
),
numbered AS (
    SELECT *, count(*) FILTER (sent_at > previous_at + INTERVAL 10 MINUTE)
                  OVER (PARTITION BY bucket, sender ORDER BY sent_at) AS burst
    FROM gaps
)
SELECT bucket, sender, min(sent_at) AS first_at, max(sent_at) AS last_at,
       count(*) AS uploads, sum(bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY bucket, sender, burst
