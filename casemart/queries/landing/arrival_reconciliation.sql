WITH landed AS (SELECT bucket, object_key, count(*) AS files FROM landing_files GROUP BY ALL),
told AS (
    SELECT bucket, object_key, count(*) AS deliveries, count(DISTINCT [sequencer]) AS versions
    FROM arrival_events JOIN $announced_uploads USING (payload)
    GROUP BY ALL
)
SELECT bucket, object_key,
       coalesce(files, 0) AS uploads,
       coalesce(deliveries, 0) AS notices,
       coalesce(versions, 0) AS announced,
       CASE WHEN uploads = 0 THEN 'no_file'
            WHEN announced < uploads THEN 'unannounced'
            ELSE 'ok'
       END AS status
FROM landed FULL JOIN told USING (bucket, object_key)
