WITH raw AS (FROM $raw_layer),
sides AS (
    SELECT prompt_safety_issues AS raw_text, prompt_safety_issues_clean AS label, true AS asked
    FROM raw
    UNION ALL
    SELECT response_safety_issues, response_safety_issues_clean, false FROM raw
)
SELECT raw_text, label,
       count(*) FILTER (asked) AS prompt_rows, count(*) FILTER (NOT asked) AS response_rows
FROM sides
GROUP BY ALL
