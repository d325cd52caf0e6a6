SELECT 'kpi' AS panel, unnest([1, 2, 3]) AS position,
       unnest(['cases', 'types', 'agencies']) AS label,
       unnest([cases, types, agencies]) AS amount, NULL::DOUBLE AS pct,
       unnest([replace(format('{:,}', cases), ',', '.')]) AS shown
FROM $headline_kpis
UNION ALL SELECT 'by_type', *, NULL FROM $share_by_type
UNION ALL SELECT 'top_agencies', *, NULL, NULL FROM $top_agencies
UNION ALL SELECT 'type_options', *, NULL, NULL, NULL FROM $type_options
