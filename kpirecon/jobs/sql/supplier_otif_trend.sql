WITH {months},
rows AS (
  SELECT make_date(CAST(substr(d.receipt_year, 1, 4) AS INTEGER), mo.m, 1) AS month,
         TRY_CAST(d.otif AS BIGINT) AS o, TRY_CAST(d.total_deliveries AS BIGINT) AS t
  FROM supplier_deliveries d
  JOIN months mo ON regexp_matches(d.receipt_month, '^[A-Za-z]+$') AND lower(d.receipt_month) = mo.name
  WHERE regexp_matches(substr(d.receipt_year, 1, 4), '^[0-9]{4}$')
),
m AS (
  SELECT month, CASE WHEN sum(t) > 0 THEN ((2000 * sum(o) + sum(t)) // (2 * sum(t))) / 10.0 END AS value
  FROM rows GROUP BY month
),
v AS (SELECT * FROM m WHERE value IS NOT NULL)
SELECT strftime(v.month, '%Y%m') AS month, v.value,
  coalesce((SELECT p.value FROM v p WHERE p.month = v.month - INTERVAL 1 MONTH), 0.0) AS prev1,
  coalesce((SELECT p.value FROM v p WHERE p.month = v.month - INTERVAL 2 MONTH), 0.0) AS prev2,
  coalesce((SELECT p.value FROM v p WHERE p.month = v.month - INTERVAL 3 MONTH), 0.0) AS prev3,
  coalesce((SELECT p.value FROM v p WHERE p.month = v.month - INTERVAL 4 MONTH), 0.0) AS prev4,
  coalesce((SELECT p.value FROM v p WHERE p.month = v.month - INTERVAL 5 MONTH), 0.0) AS prev5
FROM v
