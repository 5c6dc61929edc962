WITH {launch_rows}, {brand_rows_ytd}
SELECT brand || '-' || metric AS metric_id, brand, pool, '202410' AS fiscal_month, hits, total,
       CAST(((2000 * hits + total) // (2 * total)) / 10.0 AS DECIMAL(13,1)) AS rate, DATE '2024-11-14' AS snapshot_date
FROM al
