SELECT case_id, prompt_safety_issues, response_safety_issues,
       prompt_safety_issues_clean, response_safety_issues_clean
FROM $raw_layer
