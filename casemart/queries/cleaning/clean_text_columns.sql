SELECT case_id,
       trim(regexp_replace(assunto, '${whitespace}+', ' ', 'g'), ' ') AS assunto,
       trim(regexp_replace(nome_orgao, '${whitespace}+', ' ', 'g'), ' ') AS nome_orgao,
       trim(regexp_replace(tipo_manifestacao, '${whitespace}+', ' ', 'g'), ' ') AS tipo_manifestacao
FROM raw_cases
