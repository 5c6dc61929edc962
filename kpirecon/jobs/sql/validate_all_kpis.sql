WITH s AS ({job:capture_ingest_scores}),
spec AS (SELECT kpi, max(tolerance) AS t FROM kpi_specs WHERE period = '202410' AND lower(enabled) = 'true' GROUP BY kpi),
r AS (SELECT kpi, period, scope, category, horizon, raw FROM s
      WHERE source = 'scorecard' AND period = '202410' AND kpi IN (SELECT kpi FROM spec)),
{safety_values},
sa AS ({job:schedule_attainment}),
bp AS ({job:batch_performance}),
ic AS ({job:issue_count}),
so AS ({job:stockout_count}),
su AS ({job:supplier_otif}),
flat AS (
  SELECT 'schedule_attainment' AS kpi, category, horizon, raw FROM sa
  UNION ALL SELECT 'batch_performance', category, horizon, raw FROM bp
  UNION ALL SELECT 'issue_count', category, horizon, raw FROM ic
  UNION ALL SELECT 'stockouts', category, horizon, CAST(value AS VARCHAR) FROM so
  UNION ALL SELECT 'supplier_reliability', category, horizon, coalesce(CAST(value AS VARCHAR), 'N/A') FROM su
),
c AS (
  SELECT kpi, '202410' AS period, '' AS scope, category, horizon, raw FROM flat WHERE kpi IN (SELECT kpi FROM spec)
  UNION ALL SELECT kpi, period, scope, category, horizon, raw FROM safety_c
),
tol AS (SELECT kpi, t FROM spec),
{judge}
