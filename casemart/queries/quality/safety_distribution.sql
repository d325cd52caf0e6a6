SELECT prompt_safety_issues_clean, count(*) AS cases FROM $raw_layer GROUP BY ALL
