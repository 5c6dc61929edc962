WITH s AS ({job:capture_ingest_scores}),
r AS (SELECT kpi, period, scope, category, horizon, raw FROM s
      WHERE source = 'scorecard' AND kpi = 'schedule_attainment' AND period = '202410'),
src AS ({job:schedule_attainment}),
c AS (SELECT 'schedule_attainment' AS kpi, '202410' AS period, '' AS scope, category, horizon, raw AS raw FROM src),
tol AS (SELECT 'schedule_attainment' AS kpi, coalesce((SELECT max(tolerance) FROM kpi_specs WHERE kpi = 'schedule_attainment' AND period = '202410'), 0.5) AS t),
{judge}
