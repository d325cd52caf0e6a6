SELECT case_id, prompt_safety_issues, prompt_safety_issues_clean AS label FROM $raw_layer
