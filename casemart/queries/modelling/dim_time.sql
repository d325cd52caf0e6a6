SELECT row_number() OVER (ORDER BY ingested_at NULLS FIRST)::INT AS sk_tempo, ingested_at,
       year(ingested_at)::INT AS ano, month(ingested_at)::INT AS mes,
       day(ingested_at)::INT AS dia, (dayofweek(ingested_at) + 1)::INT AS dia_semana
FROM (SELECT DISTINCT ingested_at FROM $parse_timestamp)
