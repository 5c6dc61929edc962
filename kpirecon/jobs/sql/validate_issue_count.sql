WITH s AS ({job:capture_ingest_scores}),
r AS (SELECT kpi, period, scope, category, horizon, raw FROM s
      WHERE source = 'scorecard' AND kpi = 'issue_count' AND period = '202410'),
src AS ({job:issue_count}),
c AS (SELECT 'issue_count' AS kpi, '202410' AS period, '' AS scope, category, horizon, raw AS raw FROM src),
tol AS (SELECT 'issue_count' AS kpi, coalesce((SELECT max(tolerance) FROM kpi_specs WHERE kpi = 'issue_count' AND period = '202410'), 0.5) AS t),
{judge}
