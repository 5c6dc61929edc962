WITH {launch_rows}, {brand_rows_monthly}
SELECT brand || '-' || metric AS metric_id, brand, pool, g AS fiscal_month, hits, total,
       CAST(((2000 * hits + total) // (2 * total)) / 10.0 AS DECIMAL(13,1)) AS rate
FROM al
