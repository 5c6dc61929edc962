WITH {launch_rows},
c AS (SELECT metric, fm, count(*) FILTER (WHERE hit) AS hits, count(*) AS total FROM rows
      WHERE counted AND original_record = 1 GROUP BY metric, fm),
r AS (SELECT metric || '-WW' AS metric, fm, strptime(fm, '%Y%m')::DATE AS d,
             CAST(((2000 * hits + total) // (2 * total)) / 10.0 AS DECIMAL(13,1)) AS rate FROM c)
SELECT r.metric, r.fm AS fiscal_month, r.rate,
  coalesce((SELECT p.rate FROM r p WHERE p.metric = r.metric AND p.d = r.d - INTERVAL 1 MONTH), 0) AS prev1,
  coalesce((SELECT p.rate FROM r p WHERE p.metric = r.metric AND p.d = r.d - INTERVAL 2 MONTH), 0) AS prev2,
  coalesce((SELECT p.rate FROM r p WHERE p.metric = r.metric AND p.d = r.d - INTERVAL 3 MONTH), 0) AS prev3,
  coalesce((SELECT p.rate FROM r p WHERE p.metric = r.metric AND p.d = r.d - INTERVAL 4 MONTH), 0) AS prev4,
  coalesce((SELECT p.rate FROM r p WHERE p.metric = r.metric AND p.d = r.d - INTERVAL 5 MONTH), 0) AS prev5,
  DATE '2024-11-14' AS snapshot_date
FROM r
