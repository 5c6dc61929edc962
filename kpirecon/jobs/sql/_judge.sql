-- Aligns reported rows r with recomputed rows c over the union of keys and judges each pair.
a AS (
  SELECT coalesce(r.kpi, c.kpi) AS kpi, coalesce(r.period, c.period) AS period, coalesce(r.scope, c.scope) AS scope,
         coalesce(r.category, c.category) AS category, coalesce(r.horizon, c.horizon) AS horizon,
         r.raw AS reported_raw, c.raw AS source_raw, r.kpi IS NOT NULL AS has_r, c.kpi IS NOT NULL AS has_c
  FROM r FULL OUTER JOIN c ON r.kpi = c.kpi AND r.period = c.period AND r.scope = c.scope
                          AND r.category = c.category AND r.horizon = c.horizon
),
k AS (SELECT *, {kind:reported_raw} AS rk, {kind:source_raw} AS sk,
             contains(reported_raw, '.') AND contains(source_raw, '.') AS both_frac FROM a),
v AS (SELECT *,
        CASE WHEN rk = 'number' THEN CAST(trim(split_part(reported_raw, '%', 1)) AS DECIMAL(18,6)) END AS rv0,
        CASE WHEN sk = 'number' THEN CAST(trim(split_part(source_raw, '%', 1)) AS DECIMAL(18,6)) END AS sv0 FROM k),
w AS (SELECT *, CASE WHEN both_frac THEN rv0 ELSE round_even(rv0, 0) END AS rv,
                CASE WHEN both_frac THEN sv0 ELSE round_even(sv0, 0) END AS sv FROM v)
SELECT kpi, period, scope, category, horizon, reported_raw, source_raw,
  CASE WHEN has_r AND has_c AND rk = 'number' AND sk = 'number' THEN CAST(rv - sv AS DECIMAL(18,6)) END AS delta,
  CASE WHEN NOT has_r THEN 'missing_reported'
       WHEN NOT has_c THEN 'missing_source'
       WHEN rk = 'invalid' OR sk = 'invalid' THEN 'invalid'
       WHEN rk = 'sentinel' AND sk = 'sentinel' THEN CASE WHEN reported_raw = source_raw THEN 'match' ELSE 'mismatch' END
       WHEN rk = 'sentinel' OR sk = 'sentinel' THEN 'mismatch'
       WHEN abs(rv - sv) <= (SELECT max(t) FROM tol WHERE tol.kpi = w.kpi) THEN 'match' ELSE 'mismatch' END AS status
FROM w
