SELECT upload_id, object_key, string_split(object_key, '/')[-1] AS file_name FROM landing_files
