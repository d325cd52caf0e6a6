SELECT message_id, received_at,
       CASE WHEN event_key IS NULL THEN 'invalid'
            WHEN ends_with(event_key, '.csv') THEN 'start'
            ELSE 'ignore'
       END AS outcome,
       bucket, event_key,
       CASE WHEN outcome = 'start' THEN 's3://' || bucket || '/' || event_key END AS input_path,
       (elements - 1)::INT AS unread_records
FROM arrival_events LEFT JOIN (FROM $announced_uploads WHERE place = 1) USING (payload)
