WITH s AS ({job:capture_ingest_scores}),
o AS (SELECT * FROM s WHERE source <> 'scorecard'),
cov AS (SELECT DISTINCT source, kpi, period FROM o),
b AS (SELECT cov.source, s.kpi, s.period, s.scope, s.category, s.horizon, s.raw
      FROM s JOIN cov ON s.kpi = cov.kpi AND s.period = cov.period WHERE s.source = 'scorecard'),
a AS (
  SELECT coalesce(b.source, o.source) AS source, coalesce(b.kpi, o.kpi) AS kpi, coalesce(b.period, o.period) AS period,
         coalesce(b.scope, o.scope) AS scope, coalesce(b.category, o.category) AS category,
         coalesce(b.horizon, o.horizon) AS horizon, b.raw AS reported_raw, o.raw AS source_raw,
         b.kpi IS NOT NULL AS has_r, o.kpi IS NOT NULL AS has_c
  FROM b FULL OUTER JOIN o ON b.source = o.source AND b.kpi = o.kpi AND b.period = o.period AND b.scope = o.scope
                          AND b.category = o.category AND b.horizon = o.horizon
),
k AS (SELECT *, {kind:reported_raw} AS rk, {kind:source_raw} AS sk,
             contains(reported_raw, '.') AND contains(source_raw, '.') AS both_frac FROM a),
v AS (SELECT *,
        CASE WHEN rk = 'number' THEN CAST(trim(split_part(reported_raw, '%', 1)) AS DECIMAL(18,6)) END AS rv0,
        CASE WHEN sk = 'number' THEN CAST(trim(split_part(source_raw, '%', 1)) AS DECIMAL(18,6)) END AS sv0 FROM k),
w AS (SELECT *, CASE WHEN both_frac THEN rv0 ELSE round_even(rv0, 0) END AS rv,
                CASE WHEN both_frac THEN sv0 ELSE round_even(sv0, 0) END AS sv FROM v)
SELECT source, kpi, period, scope, category, horizon, reported_raw, source_raw,
  CASE WHEN has_r AND has_c AND rk = 'number' AND sk = 'number' THEN CAST(rv - sv AS DECIMAL(18,6)) END AS delta,
  CASE WHEN NOT has_r THEN 'missing_reported'
       WHEN NOT has_c THEN 'missing_source'
       WHEN rk = 'invalid' OR sk = 'invalid' THEN 'invalid'
       WHEN rk = 'sentinel' AND sk = 'sentinel' THEN CASE WHEN reported_raw = source_raw THEN 'match' ELSE 'mismatch' END
       WHEN rk = 'sentinel' OR sk = 'sentinel' THEN 'mismatch'
       WHEN abs(rv - sv) <= 0.5 THEN 'match' ELSE 'mismatch' END AS status
FROM w
