SELECT * FROM $raw_quality_report
