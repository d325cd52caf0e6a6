SELECT *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM $raw_layer)
UNPIVOT ("nulls" FOR column_name IN (COLUMNS(*)))
