SELECT tipo_manifestacao, count(*) AS cases FROM raw_cases GROUP BY ALL
