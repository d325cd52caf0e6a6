WITH cases AS (FROM $timed_cases)
SELECT case_id, prompt_safety_issues_clean, response_safety_issues_clean, sk_safety FROM $keyed_rows
