-- DuckDB maps one letter to one letter, so the few that map otherwise are spelled out.
SELECT CASE WHEN head = 'ß' THEN 'Ss'
            WHEN head = 'ﬁ' THEN 'Fi'
            WHEN head IN ('Ǆ', 'ǅ', 'ǆ') THEN 'ǅ'
            ELSE upper(head)
       END || lower(replace(tail, 'İ', 'i' || chr(775)))
FROM (
    SELECT tipo_manifestacao[1] AS head,
           regexp_replace(tipo_manifestacao, '(\pL)Σ(\PL|\z)', '\1ς\2', 'g')[2:] AS tail
)
