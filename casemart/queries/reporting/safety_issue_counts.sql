WITH split AS (
    SELECT tipo_manifestacao, [
        [lower(regexp_replace(item, '^${whitespace}+|${whitespace}+\z', '', 'g'))
         FOR item IN string_split(label, ',')]
        FOR label IN [prompt_safety_issues_clean, response_safety_issues_clean]
    ] AS sides
    FROM $published_cases
),
issues AS (SELECT *, unnest(list_distinct(flatten(sides))) AS issue FROM split)
SELECT tipo_manifestacao, issue,
       count(*) FILTER (list_contains(sides[1], issue)) AS prompt_cases,
       count(*) FILTER (list_contains(sides[2], issue)) AS response_cases,
       count(*) FILTER (list_contains(sides[1], issue) AND list_contains(sides[2], issue))
           AS both_cases
FROM issues
WHERE issue NOT IN ('', 'none')
GROUP BY ALL
