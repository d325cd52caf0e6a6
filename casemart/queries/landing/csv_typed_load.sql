WITH named AS (
    SELECT upload_id, record_no, header, cells, unnest(list_distinct(header)) AS column_name
    FROM $accepted_records
),
typed AS (
    SELECT upload_id, record_no, column_name, cell,
           CASE WHEN bool_and(regexp_full_match(cell, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]'))
                     OVER same_column THEN 'boolean'
                WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')
                              AND try_cast(cell AS BIGINT) IS NOT NULL) OVER same_column THEN 'integer'
                WHEN bool_and(
                    regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                ) OVER same_column THEN 'double'
                ELSE 'string'
           END AS data_type
    FROM (SELECT *, cells[list_position(header, column_name)] AS cell FROM named)
    WHERE cell IS NOT NULL
    WINDOW same_column AS (PARTITION BY column_name)
)
SELECT upload_id, record_no, column_name, data_type,
       CASE WHEN data_type = 'boolean' THEN lower(cell) = 'true' END AS boolean_value,
       CASE WHEN data_type = 'integer' THEN try_cast(cell AS BIGINT) END AS integer_value,
       CASE WHEN data_type = 'double' THEN try_cast(cell AS DOUBLE) END AS double_value,
       CASE WHEN data_type = 'string' THEN cell END AS string_value
FROM typed
