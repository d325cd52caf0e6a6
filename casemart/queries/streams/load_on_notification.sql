WITH requests AS (
    SELECT bucket, object_key, received_at
    FROM arrival_events JOIN $announced_uploads USING (payload)
    WHERE place = 1 AND ends_with(event_key, '.csv')
),
named AS (
    SELECT bucket, object_key, (
        SELECT upload_id FROM landing_files AS held
        WHERE held.bucket = requests.bucket AND held.object_key = requests.object_key
          AND uploaded_at <= received_at
        ORDER BY uploaded_at DESC, upload_id DESC
        LIMIT 1
    ) AS upload_id
    FROM requests
),
asked AS (
    SELECT named.*, coalesce(verdict, 'no_file') AS outcome, count(*) AS requests
    FROM named LEFT JOIN $judged_uploads USING (upload_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (_ingested_at) FROM asked LEFT JOIN $loaded_records USING (upload_id)
