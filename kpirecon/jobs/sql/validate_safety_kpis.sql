WITH s AS ({job:capture_ingest_scores}),
r AS (SELECT kpi, period, scope, category, horizon, raw FROM s
      WHERE source = 'scorecard' AND kpi IN ('sif_incidents', 'sif_controls', 'sif_reporting') AND period = '202410'),
{safety_values},
c AS (SELECT * FROM safety_c),
tol AS (SELECT k.kpi, coalesce((SELECT max(tolerance) FROM kpi_specs p WHERE p.kpi = k.kpi AND p.period = '202410'), 0.5) AS t
        FROM (VALUES ('sif_incidents'), ('sif_controls'), ('sif_reporting')) k(kpi)),
{judge}
