WITH rebuilt AS (
    SELECT member_of AS name FROM $distinct_members
    UNION ALL SELECT 'fato_manifestacoes' FROM raw_cases
)
SELECT table_name, row_count AS rows_before,
       (SELECT count(*) FROM rebuilt WHERE name = table_name) AS rows_after
FROM $star_sink
