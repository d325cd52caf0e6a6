SELECT * FROM $case_upsert
