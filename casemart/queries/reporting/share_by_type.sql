SELECT *, 100 * cases / sum(cases) OVER () AS pct FROM $volume_by_type
