WITH headers AS (
    SELECT upload_id, header,
           ['enhanced_prompt', 'enhanced_completion', 'assunto', 'completion', 'nome_orgao',
            'prompt', 'tipo_manifestacao', 'prompt_safety_issues', 'response_safety_issues']
               AS expected
    FROM $judged_uploads
    WHERE verdict NOT IN ('not_csv', 'bad_encoding', 'empty')
),
compared AS (
    SELECT *,
           list_filter(expected, lambda name: name NOT IN header) AS missing,
           list_filter(
               header, lambda name, n: name NOT IN expected OR list_position(header, name) < n
           ) AS extra,
           [list_position(header, name) FOR name IN expected IF list_contains(header, name)]
               AS places
    FROM headers
    WHERE header <> expected
)
SELECT upload_id, len(header)::INT AS header_fields,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns,
       places <> list_sort(places) AS reordered
FROM compared
