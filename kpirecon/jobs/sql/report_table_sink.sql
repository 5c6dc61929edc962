SELECT kpi, period, 'comparison' AS record_type, scope, category, horizon, reported_raw, source_raw, delta, status
FROM ({job:validate_all_kpis})
UNION ALL
SELECT kpi, period, drift, NULL, category, NULL, NULL, NULL, NULL, NULL
FROM ({job:category_drift})
