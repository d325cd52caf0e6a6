WITH RECURSIVE
agencies AS (SELECT DISTINCT nome_orgao, total FROM $compared_subjects),
links AS MATERIALIZED (
    SELECT nome_orgao AS reached, peer FROM $agency_cosines WHERE round(similarity, 9) >= 0.5
),
reach AS (
    SELECT nome_orgao, total, nome_orgao AS reached FROM agencies
    UNION
    SELECT nome_orgao, total, peer FROM reach JOIN links USING (reached)
)
SELECT nome_orgao, community,
       count(*) OVER (PARTITION BY community) AS agencies,
       sum(total) OVER (PARTITION BY community)::BIGINT AS community_cases
FROM (SELECT nome_orgao, total, min(reached) AS community FROM reach GROUP BY ALL)
