SELECT row_number() OVER (ORDER BY _source_file, _ingested_at) AS sk_carga, *
FROM (SELECT DISTINCT _source_file, _ingested_at FROM raw_cases)
