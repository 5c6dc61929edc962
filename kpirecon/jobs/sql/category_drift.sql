WITH s AS ({job:capture_ingest_scores}),
spec AS (SELECT kpi, expected FROM kpi_specs
         WHERE period = '202410' AND lower(enabled) = 'true' AND nested_by IS NULL),
sa AS ({job:schedule_attainment}),
bp AS ({job:batch_performance}),
ic AS ({job:issue_count}),
so AS ({job:stockout_count}),
su AS ({job:supplier_otif}),
src AS (
  SELECT 'schedule_attainment' AS kpi, category FROM sa
  UNION ALL SELECT 'batch_performance', category FROM bp
  UNION ALL SELECT 'issue_count', category FROM ic
  UNION ALL SELECT 'stockouts', category FROM so
  UNION ALL SELECT 'supplier_reliability', category FROM su
),
seen AS (
  SELECT DISTINCT kpi, category FROM (
    SELECT kpi, category FROM s WHERE source = 'scorecard' AND period = '202410'
    UNION ALL SELECT kpi, category FROM src
  ) x WHERE kpi IN (SELECT kpi FROM spec)
),
expected AS (SELECT DISTINCT kpi, unnest(expected) AS category FROM spec)
SELECT e.kpi, '202410' AS period, e.category, 'missing' AS drift FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.kpi = e.kpi AND x.category = e.category)
UNION ALL
SELECT x.kpi, '202410', x.category, 'new' FROM seen x
WHERE NOT EXISTS (SELECT 1 FROM expected e WHERE e.kpi = x.kpi AND e.category = x.category)
