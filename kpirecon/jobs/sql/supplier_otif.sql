WITH {months},
rows AS (
  SELECT make_date(CAST(substr(d.receipt_year, 1, 4) AS INTEGER), mo.m, 1) AS month,
         TRY_CAST(d.otif AS BIGINT) AS o, TRY_CAST(d.total_deliveries AS BIGINT) AS t
  FROM supplier_deliveries d
  JOIN months mo ON regexp_matches(d.receipt_month, '^[A-Za-z]+$') AND lower(d.receipt_month) = mo.name
  WHERE regexp_matches(substr(d.receipt_year, 1, 4), '^[0-9]{4}$')
),
s AS (
  SELECT 'YTD' AS horizon, sum(o) AS so, sum(t) AS st FROM rows WHERE month BETWEEN DATE '2024-01-01' AND DATE '2024-10-01'
  UNION ALL
  SELECT 'MTD', sum(o), sum(t) FROM rows WHERE month = DATE '2024-10-01'
)
SELECT 'LM & SM' AS category, horizon,
       CASE WHEN st > 0 THEN ((2000 * so + st) // (2 * st)) / 10.0 END AS value
FROM s
