SELECT * FROM $fact_cases
