SELECT DISTINCT bucket, object_key, sequencer, string_split(object_key, '/')[-1] AS source_file
FROM $announced_uploads
WHERE ends_with(object_key, '.csv')
