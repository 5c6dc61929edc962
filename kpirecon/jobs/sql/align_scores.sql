WITH s AS ({job:capture_ingest_scores}),
r AS (SELECT * FROM s WHERE kpi = 'otif_delivery' AND source = 'scorecard'),
c AS (SELECT * FROM s WHERE kpi = 'otif_delivery' AND source = 'otif_dashboard')
SELECT 'otif_delivery' AS kpi, coalesce(r.period, c.period) AS period, coalesce(r.scope, c.scope) AS scope,
       coalesce(r.category, c.category) AS category, coalesce(r.horizon, c.horizon) AS horizon,
       r.raw AS reported_raw, c.raw AS source_raw
FROM r FULL OUTER JOIN c ON r.period = c.period AND r.scope = c.scope AND r.category = c.category AND r.horizon = c.horizon
