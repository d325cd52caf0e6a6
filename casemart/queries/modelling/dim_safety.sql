SELECT row_number() OVER (ORDER BY prompt_safety_issues_clean, response_safety_issues_clean)::INT
           AS sk_safety, *
FROM (SELECT DISTINCT prompt_safety_issues_clean, response_safety_issues_clean FROM $raw_layer)
