WITH months AS (
    SELECT date_trunc('month', ingested_at)::DATE AS month_start, assunto, count(*) AS cases
    FROM $published_cases
    WHERE ingested_at IS NOT NULL AND assunto <> ''
    GROUP BY ALL
),
compared AS (
    SELECT own.*, coalesce(earlier.cases, 0) AS previous_cases, own.cases - previous_cases AS growth
    FROM months AS own
    LEFT JOIN months AS earlier
        ON earlier.assunto = own.assunto
        AND earlier.month_start + INTERVAL 1 MONTH = own.month_start
)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY growth DESC, assunto)::INT AS position,
       assunto, cases, previous_cases, growth
FROM compared
WHERE growth > 0 AND month_start > (SELECT min(month_start) FROM months)
QUALIFY position <= 10
