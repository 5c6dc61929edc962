WITH s AS ({job:capture_ingest_scores}),
r AS (SELECT * FROM s WHERE kpi = 'otif_delivery' AND source = 'scorecard'),
c AS (SELECT * FROM s WHERE kpi = 'otif_delivery' AND source = 'otif_dashboard'),
a AS (
  SELECT coalesce(r.period, c.period) AS period, coalesce(r.scope, c.scope) AS scope,
         coalesce(r.category, c.category) AS category, coalesce(r.horizon, c.horizon) AS horizon,
         r.raw AS reported_raw, c.raw AS source_raw, r.kpi IS NOT NULL AS has_r, c.kpi IS NOT NULL AS has_c
  FROM r FULL OUTER JOIN c ON r.period = c.period AND r.scope = c.scope AND r.category = c.category AND r.horizon = c.horizon
),
k AS (SELECT *, {kind:reported_raw} AS rk, {kind:source_raw} AS sk,
             contains(reported_raw, '.') AND contains(source_raw, '.') AS both_frac FROM a)
SELECT 'otif_delivery' AS kpi, period, scope, category, horizon, reported_raw, source_raw,
  CASE WHEN NOT has_r THEN 'missing_reported'
       WHEN NOT has_c THEN 'missing_source'
       WHEN rk = 'invalid' OR sk = 'invalid' THEN 'invalid'
       WHEN rk = 'sentinel' AND sk = 'sentinel' THEN CASE WHEN reported_raw = source_raw THEN 'match' ELSE 'mismatch' END
       WHEN rk = 'sentinel' OR sk = 'sentinel' THEN 'mismatch'
       WHEN both_frac THEN CASE WHEN split_part(reported_raw, '%', 1) = split_part(source_raw, '%', 1) THEN 'match' ELSE 'mismatch' END
       WHEN round_even(CAST(trim(split_part(reported_raw, '%', 1)) AS DECIMAL(18,6)), 0)
          = round_even(CAST(trim(split_part(source_raw, '%', 1)) AS DECIMAL(18,6)), 0) THEN 'match'
       ELSE 'mismatch' END AS status
FROM k
