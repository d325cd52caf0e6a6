SELECT * FROM raw_cases
