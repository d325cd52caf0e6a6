-- The data records of accepted uploads; `cells` are the fields with missing values as null.
SELECT *, list_transform(fields, lambda field: CASE WHEN field NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
) THEN field END) AS cells
FROM $judged_uploads JOIN $csv_records USING (upload_id)
WHERE verdict = 'accepted' AND record_no > 0
