SELECT case_id, year(ingested_at)::INT AS ano, month(ingested_at)::INT AS mes,
       day(ingested_at)::INT AS dia, (dayofweek(ingested_at) + 1)::INT AS dia_semana
FROM $parse_timestamp
