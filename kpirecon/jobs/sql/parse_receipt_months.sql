WITH {months},
l AS (SELECT DISTINCT receipt_month, receipt_year FROM supplier_deliveries)
SELECT l.receipt_month, l.receipt_year,
  CASE WHEN regexp_matches(substr(l.receipt_year, 1, 4), '^[0-9]{4}$') AND regexp_matches(l.receipt_month, '^[A-Za-z]+$') AND mo.m IS NOT NULL
       THEN make_date(CAST(substr(l.receipt_year, 1, 4) AS INTEGER), mo.m, 1) END AS month_start
FROM l LEFT JOIN months mo ON lower(l.receipt_month) = mo.name
