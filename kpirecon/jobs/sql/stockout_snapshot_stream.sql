SELECT snapshot_month, coalesce(upper(region), 'UNKNOWN') AS region, count(*) AS rows, count(DISTINCT stockout_id) AS stockouts
FROM stockout_snapshots
WHERE original_record = 1 AND upper(reporting_indicator) IN ('Y', 'N/A') AND upper(reason) LIKE '%TRANSPORT%'
  AND upper(driven_by) = 'SUPPLY DRIVEN'
GROUP BY ALL
