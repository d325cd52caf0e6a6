SELECT nome_orgao,
       row_number() OVER (PARTITION BY nome_orgao ORDER BY round(similarity, 9) DESC, peer)::INT
           AS position,
       peer, similarity, shared_subjects
FROM $agency_cosines
QUALIFY position <= 3
