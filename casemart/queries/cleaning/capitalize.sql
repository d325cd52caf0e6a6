SELECT case_id, tipo_manifestacao, $sentence_case_type AS capitalized FROM raw_cases
