WITH s AS (SELECT site_id, CAST(sum(controlled) AS BIGINT) AS n, CAST(sum(reported) AS BIGINT) AS d FROM safety_facts GROUP BY site_id)
SELECT site_id, n, d,
  CASE WHEN n IS NULL OR d IS NULL THEN NULL WHEN d = 0 THEN 0.0 ELSE n / d END AS quotient,
  CASE WHEN n IS NULL OR d IS NULL THEN NULL WHEN d = 0 AND n = 0 THEN 100.0 WHEN d = 0 THEN 0.0 ELSE 100.0 * n / d END AS percentage
FROM s
