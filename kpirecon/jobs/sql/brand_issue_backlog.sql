WITH p AS (SELECT DISTINCT period, last_day(CAST(strptime(period, '%Y%m') AS DATE)) AS month_end FROM kpi_specs),
i AS (SELECT upper(trim(brand)) AS brand, issue_id, record_id, opened_date, issue_status FROM quality_issues WHERE issue_id IS NOT NULL),
-- Each issue as it stood at each month's end.
known AS (
  SELECT period, brand, issue_id, issue_status,
         strftime(min(opened_date) OVER (PARTITION BY period, brand, issue_id), '%Y%m') AS opened_in
  FROM p JOIN i ON opened_date <= month_end
  QUALIFY row_number() OVER (PARTITION BY period, brand, issue_id ORDER BY opened_date DESC, record_id DESC) = 1
)
SELECT period, brand, count(*) FILTER (opened_in = period) AS opened,
       count(*) FILTER (opened_in[:4] = period[:4]) AS opened_ytd,
       count(*) FILTER (issue_status IS NULL OR upper(trim(issue_status)) NOT IN ('CLOSED', 'CANCELLED')) AS active
FROM known GROUP BY period, brand
