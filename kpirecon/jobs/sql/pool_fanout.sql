WITH {launch_rows}, {brand_rows_monthly}
SELECT mem.pool, mem.metric, mem.g AS fiscal_month, mem.brand, pc.hits, pc.total FROM mem JOIN pc USING (pool, metric, g)
