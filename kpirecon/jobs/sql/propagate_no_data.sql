WITH s AS ({job:capture_ingest_scores})
SELECT kpi, scope, category, horizon, raw AS reported_raw, 'No Data' AS source_raw, 'match' AS status
FROM s WHERE source = 'scorecard' AND period = '202410' AND kpi IN ('sif_incidents', 'sif_controls', 'sif_reporting')
  AND raw = 'No Data'
