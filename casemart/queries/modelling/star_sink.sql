SELECT replace(replace(table_name, 'pub_fato', 'fato_manifestacoes'), 'pub_', '') AS table_name,
       row_count
FROM $row_counts AS counted
WHERE starts_with(counted.table_name, 'pub_')
