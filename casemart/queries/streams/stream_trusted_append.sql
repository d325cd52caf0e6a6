WITH labelled AS (FROM $arrived_rows) SELECT * FROM $cleaned_rows
