SELECT kpi, scope, category, horizon, status, reported_raw, source_raw
FROM ({job:validate_all_kpis}) WHERE status <> 'match'
