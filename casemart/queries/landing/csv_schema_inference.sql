WITH named AS (
    SELECT upload_id, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name
    FROM $judged_uploads
    WHERE verdict = 'accepted'
),
found AS (
    SELECT named.*, record_no, cells[position] AS cell
    FROM named LEFT JOIN $accepted_records USING (upload_id)
)
SELECT upload_id, position, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]'))
                THEN 'boolean'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+'))
                 AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'integer'
            WHEN bool_and(
                regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            ) THEN 'double'
            ELSE 'string'
       END AS inferred_type,
       count(cell) AS present,
       count(record_no) - count(cell) AS missing
FROM found
GROUP BY upload_id, position, column_name
