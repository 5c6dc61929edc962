WITH s AS ({job:capture_ingest_scores}),
r AS (SELECT kpi, period, scope, category, horizon, raw FROM s
      WHERE source = 'scorecard' AND kpi = 'supplier_reliability' AND period = '202410'),
src AS ({job:supplier_otif}),
c AS (SELECT 'supplier_reliability' AS kpi, '202410' AS period, '' AS scope, category, horizon, coalesce(CAST(value AS VARCHAR), 'N/A') AS raw FROM src),
tol AS (SELECT 'supplier_reliability' AS kpi, coalesce((SELECT max(tolerance) FROM kpi_specs WHERE kpi = 'supplier_reliability' AND period = '202410'), 0.5) AS t),
{judge}
