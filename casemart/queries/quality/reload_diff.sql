WITH cases AS (
    SELECT _source_file, ingested_at, case_id, list_sort(list(DISTINCT content)) AS contents
    FROM $row_contents
    WHERE ingested_at IS NOT NULL
    GROUP BY ALL
),
reloads AS (
    SELECT _source_file, ingested_at,
           lag(ingested_at) OVER (PARTITION BY _source_file ORDER BY ingested_at) AS previous_at
    FROM (SELECT DISTINCT _source_file, ingested_at FROM cases)
    QUALIFY previous_at IS NOT NULL
),
newer AS (
    SELECT reloads.*, case_id, contents AS new_rows
    FROM reloads JOIN cases USING (_source_file, ingested_at)
),
older AS (
    SELECT reloads.*, case_id, contents AS old_rows
    FROM reloads
    JOIN cases ON cases._source_file = reloads._source_file AND cases.ingested_at = previous_at
)
SELECT _source_file, ingested_at, previous_at,
       count(*) FILTER (old_rows IS NULL) AS added,
       count(*) FILTER (new_rows IS NULL) AS removed,
       count(*) FILTER (to_json(old_rows) <> to_json(new_rows)) AS changed,
       count(*) FILTER (to_json(old_rows) = to_json(new_rows)) AS unchanged
FROM newer FULL JOIN older USING (_source_file, ingested_at, previous_at, case_id)
GROUP BY ALL
