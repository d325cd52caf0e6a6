SELECT * EXCLUDE (record_no) FROM $loaded_records
