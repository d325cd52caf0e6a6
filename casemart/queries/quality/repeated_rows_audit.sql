WITH copies AS (
    SELECT _source_file, _ingested_at, count(*) AS copies, row_number() OVER (
        PARTITION BY content ORDER BY ingested_at NULLS FIRST, _source_file, _ingested_at
    ) AS appearance
    FROM $row_contents
    GROUP BY content, ingested_at, _source_file, _ingested_at
)
SELECT _source_file, _ingested_at, sum(copies)::BIGINT AS total_rows, count(*) AS distinct_rows,
       count(*) FILTER (appearance = 1) AS new_rows
FROM copies
GROUP BY ALL
