WITH listed AS (SELECT ['dim_tipo', 'dim_orgao', 'dim_safety', 'dim_tempo'] AS names),
used AS (
    SELECT unnest((FROM listed)) AS name, unnest([sk_tipo, sk_orgao, sk_safety, sk_tempo]) AS key
    FROM pub_fato
),
known AS (
    SELECT 'dim_tipo' AS name, sk_tipo AS key FROM pub_dim_tipo
    UNION ALL SELECT 'dim_orgao', sk_orgao FROM pub_dim_orgao
    UNION ALL SELECT 'dim_safety', sk_safety FROM pub_dim_safety
    UNION ALL SELECT 'dim_tempo', sk_tempo FROM pub_dim_tempo
),
unused AS (FROM known ANTI JOIN used USING (name, key)),
found AS (FROM used SEMI JOIN known USING (name, key)),
orphans AS (FROM used ANTI JOIN known USING (name, key))
SELECT dimension,
       (SELECT count(*) FROM known WHERE name = dimension) AS members,
       (SELECT count(*) FROM unused WHERE name = dimension) AS unused_members,
       (SELECT count(*) FROM found WHERE name = dimension) AS matched_rows,
       (SELECT count(*) - count(key) FROM used WHERE name = dimension) AS null_key_rows,
       (SELECT count(key) FROM orphans WHERE name = dimension) AS orphan_rows,
       (SELECT count(DISTINCT key) FROM orphans WHERE name = dimension) AS orphan_keys
FROM (SELECT unnest(names) AS dimension FROM listed)
