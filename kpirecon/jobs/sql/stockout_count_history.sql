WITH cats(category) AS (VALUES ('WW'), ('NA'), ('EMEA'), ('APAC'), ('LATAM')),
s AS (SELECT *, (original_record = 1 AND upper(reporting_indicator) IN ('Y', 'N/A') AND upper(reason) LIKE '%TRANSPORT%'
                AND upper(driven_by) = 'SUPPLY DRIVEN') AS q FROM stockout_snapshots),
sm AS (SELECT DISTINCT snapshot_month FROM stockout_snapshots)
SELECT sm.snapshot_month, c.category,
  CAST(count(s.q) FILTER (WHERE s.q AND s.fiscal_month = replace(sm.snapshot_month, '-', '')) AS BIGINT) AS month,
  CAST(count(s.q) FILTER (WHERE s.q AND s.fiscal_year = substr(sm.snapshot_month, 1, 4)) AS BIGINT) AS year
FROM sm CROSS JOIN cats c
LEFT JOIN s ON s.snapshot_month = sm.snapshot_month AND (c.category = 'WW' OR upper(s.region) = c.category)
GROUP BY sm.snapshot_month, c.category
