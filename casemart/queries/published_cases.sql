-- Every published case with the values of all four dimensions.
SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at)
FROM pub_fato
LEFT JOIN pub_dim_tipo USING (sk_tipo)
LEFT JOIN pub_dim_orgao USING (sk_orgao)
LEFT JOIN pub_dim_safety USING (sk_safety)
LEFT JOIN pub_dim_tempo USING (sk_tempo)
