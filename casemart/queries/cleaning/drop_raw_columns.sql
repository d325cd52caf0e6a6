SELECT * EXCLUDE (prompt_safety_issues, response_safety_issues) FROM raw_cases
