WITH labelled AS (FROM $raw_layer) FROM $cleaned_rows
