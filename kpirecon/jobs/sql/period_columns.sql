WITH p AS (SELECT calendar_date AS run_date, CAST(date_trunc('month', calendar_date) - INTERVAL 1 MONTH AS DATE) AS s FROM close_calendar)
SELECT run_date, s AS period_start, strftime(s, '%m') AS mm, strftime(s, '%b') AS mon, strftime(s, '%Y') AS yyyy,
  strftime(s, '%Y%m') AS yyyymm, strftime(s, '%m%Y') AS mmyyyy, strftime(s, '%Y-%m') AS yyyy_dash_mm,
  strftime(s, '%Y_%b') AS yyyy_mon, strftime(s, '%b-%Y') AS mon_yyyy
FROM p
