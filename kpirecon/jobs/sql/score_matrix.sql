WITH s AS ({job:capture_ingest_scores}),
o AS (SELECT * FROM s WHERE kpi = 'otif_delivery')
SELECT strftime(strptime(period, '%Y%m'), '%Y_%b') AS DATE, scope AS SCOPE, category AS CATEGORY,
  max(raw) FILTER (WHERE horizon = 'YTD' AND source = 'scorecard') AS YTD_SCORECARD,
  max(raw) FILTER (WHERE horizon = 'YTD' AND source = 'otif_dashboard') AS YTD_OTIF_DASHBOARD,
  max(raw) FILTER (WHERE horizon = 'MTD' AND source = 'scorecard') AS MTD_SCORECARD,
  max(raw) FILTER (WHERE horizon = 'MTD' AND source = 'otif_dashboard') AS MTD_OTIF_DASHBOARD
FROM o GROUP BY period, scope, category
