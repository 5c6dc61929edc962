SELECT launch_id, modified_at, pool, (pool IS NOT NULL AND pool <> '') AS pooled FROM launches
WHERE pool IS NULL OR pool = '' OR original_record = 1
