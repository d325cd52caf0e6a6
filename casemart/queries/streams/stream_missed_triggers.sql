WITH deliveries AS (FROM arrival_events JOIN $announced_uploads USING (payload) WHERE place = 1)
SELECT upload_id, count(received_at) AS triggers,
       make_timestamp(epoch_us(min(received_at))) AS triggered_at, count(received_at) = 0 AS missed
FROM landing_files AS uploads
LEFT JOIN deliveries
    ON deliveries.bucket = uploads.bucket AND deliveries.object_key = uploads.object_key
   AND received_at BETWEEN uploaded_at AND uploaded_at + INTERVAL 15 MINUTE
WHERE ends_with(uploads.object_key, '.csv')
GROUP BY upload_id
