WITH counts AS (
    SELECT _source_file, ingested_at, tipo_manifestacao, count(*) AS cases
    FROM $timed_cases
    WHERE tipo_manifestacao IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY ALL
),
sides AS (
    SELECT _source_file, ingested_at, tipo_manifestacao, cases AS own, 0 AS earlier FROM counts
    UNION ALL
    SELECT loads.*, tipo_manifestacao, 0, cases
    FROM (SELECT DISTINCT _source_file, ingested_at FROM counts) AS loads
    JOIN counts ON counts.ingested_at < loads.ingested_at
),
by_type AS (
    SELECT _source_file, ingested_at, sum(own) AS in_load, sum(earlier) AS in_baseline,
           (sum(in_load) OVER one_load)::BIGINT AS load_rows,
           (sum(in_baseline) OVER one_load)::BIGINT AS baseline_rows
    FROM sides
    GROUP BY _source_file, ingested_at, tipo_manifestacao
    WINDOW one_load AS (PARTITION BY _source_file, ingested_at)
)
SELECT _source_file, ingested_at, load_rows, baseline_rows,
       sum(abs(in_load / load_rows - in_baseline / nullif(baseline_rows, 0))) / 2 AS distance
FROM by_type
GROUP BY ALL
