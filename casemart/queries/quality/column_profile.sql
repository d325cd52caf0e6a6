WITH cells AS (
    FROM raw_cases UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (case_id))))
)
SELECT column_name,
       count(case_id) - count(text) AS null_rows,
       count(*) FILTER (regexp_full_match(text, '${whitespace}*')) AS blank_rows,
       count(DISTINCT text) AS distinct_values,
       min(length(text))::INT AS min_length,
       max(length(text))::INT AS max_length,
       avg(length(text)) AS mean_length
FROM $schema_profile LEFT JOIN cells USING (column_name)
WHERE data_type = 'string' AND NOT ends_with(column_name, '_clean')
GROUP BY column_name
