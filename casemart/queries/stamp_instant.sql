SELECT CASE WHEN regexp_full_match(
    _ingested_at,
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)'
) THEN make_timestamp(epoch_us(try_cast(_ingested_at AS TIMESTAMPTZ))) END
