SELECT case_id, regexp_replace(prompt, '${whitespace}+', ' ', 'g') AS prompt FROM raw_cases
