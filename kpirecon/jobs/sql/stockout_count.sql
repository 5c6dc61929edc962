WITH cats(category) AS (VALUES ('WW'), ('NA'), ('EMEA'), ('APAC'), ('LATAM')),
q AS (
  SELECT * FROM stockout_snapshots
  WHERE snapshot_month = '2024-10' AND original_record = 1
    AND upper(reporting_indicator) IN ('Y', 'N/A') AND upper(reason) LIKE '%TRANSPORT%'
    AND upper(driven_by) = 'SUPPLY DRIVEN'
)
SELECT c.category, h.horizon,
       CAST((SELECT count(*) FROM q WHERE (c.category = 'WW' OR upper(q.region) = c.category)
              AND ((h.horizon = 'MTD' AND q.fiscal_month = '202410') OR (h.horizon = 'YTD' AND q.fiscal_year = '2024'))) AS BIGINT) AS value
FROM cats c CROSS JOIN (VALUES ('YTD'), ('MTD')) h(horizon)
