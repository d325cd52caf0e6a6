SELECT upload_id,
       CASE WHEN epoch_us(clock) % 1000000 = 0 THEN strftime(clock, '%Y-%m-%dT%H:%M:%S+00:00')
            ELSE strftime(clock, '%Y-%m-%dT%H:%M:%S.%f+00:00')
       END AS stamp
FROM (SELECT upload_id, make_timestamp(epoch_us(uploaded_at)) AS clock FROM landing_files)
