WITH s AS ({job:capture_ingest_scores}),
r AS (SELECT kpi, period, scope, category, horizon, raw FROM s
      WHERE source = 'scorecard' AND kpi = 'stockouts' AND period = '202410'),
src AS ({job:stockout_count}),
c AS (SELECT 'stockouts' AS kpi, '202410' AS period, '' AS scope, category, horizon, CAST(value AS VARCHAR) AS raw FROM src),
tol AS (SELECT 'stockouts' AS kpi, coalesce((SELECT max(tolerance) FROM kpi_specs WHERE kpi = 'stockouts' AND period = '202410'), 0.5) AS t),
{judge}
