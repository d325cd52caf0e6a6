-- The rows of the caller's `loaded`, followed by their two safety labels.
WITH texts AS (
    SELECT prompt_safety_issues AS issues FROM loaded
    UNION
    SELECT response_safety_issues FROM loaded
),
labels AS (
    SELECT issues,
           CASE WHEN NOT regexp_full_match(issues, '${whitespace}*nan${whitespace}*')
                THEN nullif(regexp_replace(regexp_replace(issues, '[\[\]"'']', '', 'g'),
                                           '^${whitespace}+|${whitespace}+\z', '', 'g'), '')
           END AS label
    FROM texts
)
SELECT loaded.*,
       coalesce(asked.label, 'none') AS prompt_safety_issues_clean,
       coalesce(answered.label, 'none') AS response_safety_issues_clean
FROM loaded
LEFT JOIN labels AS asked ON asked.issues = prompt_safety_issues
LEFT JOIN labels AS answered ON answered.issues = response_safety_issues
