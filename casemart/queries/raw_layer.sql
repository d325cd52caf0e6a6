WITH loaded AS (FROM raw_cases) FROM $labelled_rows
