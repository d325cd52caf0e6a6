SELECT case_id, regexp_replace(prompt, '^${whitespace}+|${whitespace}+\z', '', 'g') AS prompt
FROM raw_cases
