WITH m AS ({job:otl_brand_monthly}),
r AS (SELECT *, strptime(fiscal_month, '%Y%m')::DATE AS d FROM m)
SELECT r.metric_id, r.brand, r.pool, r.fiscal_month, r.rate,
  coalesce((SELECT p.rate FROM r p WHERE p.metric_id = r.metric_id AND p.pool = r.pool AND p.d = r.d - INTERVAL 1 MONTH), 0) AS prev1,
  coalesce((SELECT p.rate FROM r p WHERE p.metric_id = r.metric_id AND p.pool = r.pool AND p.d = r.d - INTERVAL 2 MONTH), 0) AS prev2,
  coalesce((SELECT p.rate FROM r p WHERE p.metric_id = r.metric_id AND p.pool = r.pool AND p.d = r.d - INTERVAL 3 MONTH), 0) AS prev3,
  coalesce((SELECT p.rate FROM r p WHERE p.metric_id = r.metric_id AND p.pool = r.pool AND p.d = r.d - INTERVAL 4 MONTH), 0) AS prev4,
  coalesce((SELECT p.rate FROM r p WHERE p.metric_id = r.metric_id AND p.pool = r.pool AND p.d = r.d - INTERVAL 5 MONTH), 0) AS prev5,
  DATE '2024-11-14' AS snapshot_date
FROM r
