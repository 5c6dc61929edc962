-- Each close day is replayed on its own: the launches counted then against those counted now.
WITH days AS (
  SELECT calendar_date AS d, strftime(calendar_date - INTERVAL 1 MONTH, '%Y%m') AS period FROM close_calendar
  WHERE calendar_date = month_start_date + 10 AND calendar_date BETWEEN DATE '2021-02-01' AND DATE '2024-12-31'
),
known AS (
  SELECT d, period, false AS now, l.* FROM days JOIN launches l ON l.modified_at < d
  QUALIFY row_number() OVER (PARTITION BY d, launch_id ORDER BY modified_at DESC) = 1
  UNION ALL
  SELECT d, period, true, l.* FROM days CROSS JOIN (
    SELECT * FROM launches QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY modified_at DESC) = 1) l
),
live AS (SELECT * FROM known WHERE original_record = 1 AND upper(trim(on_hold)) <> 'TRUE' AND upper(trim(plan_cancelled)) <> 'TRUE'),
counted AS (
  SELECT 'OTL-DC-WW' AS metric, period, now, launch_id, coalesce(upper(trim(dc_status)) = 'ON-TIME', false)::INT AS hit
  FROM live WHERE strftime(dc_plan_date, '%Y%m') = period
  UNION ALL
  SELECT 'OTL-G15-WW', period, now, launch_id, coalesce(upper(trim(launch_status)) = 'ON-TIME', false)::INT
  FROM live WHERE strftime(sales_plan_date, '%Y%m') = period AND g15 = 'Yes'
),
sides AS (
  SELECT metric, period, launch_id, max(hit) FILTER (NOT now) AS was, max(hit) FILTER (now) AS is_now
  FROM counted GROUP BY ALL
)
SELECT metric, period AS fiscal_month, count(was) AS published_total, count(is_now) AS current_total,
  CAST(((2000 * sum(was) + count(was)) // nullif(2 * count(was), 0)) / 10.0 AS DECIMAL(13,1)) AS published_rate,
  CAST(((2000 * sum(is_now) + count(is_now)) // nullif(2 * count(is_now), 0)) / 10.0 AS DECIMAL(13,1)) AS current_rate,
  count(*) FILTER (was IS NULL) AS added, count(*) FILTER (is_now IS NULL) AS removed, count(*) FILTER (was <> is_now) AS restated
FROM sides GROUP BY metric, period
