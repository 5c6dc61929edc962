-- Brand rates: unpooled brands count their own rows, pooled brands take their pool's original counts.
r2 AS (SELECT *, upper(trim(brand)) AS b, (pool IS NOT NULL AND pool <> '') AS pooled FROM rows WHERE {range}),
unp AS (SELECT b AS brand, 'null' AS pool, metric, {grain} AS g, count(*) FILTER (WHERE hit) AS hits, count(*) AS total
        FROM r2 WHERE NOT pooled AND counted GROUP BY ALL),
pc AS (SELECT pool, metric, {grain} AS g, count(*) FILTER (WHERE hit) AS hits, count(*) AS total
       FROM r2 WHERE pooled AND counted AND original_record = 1 GROUP BY ALL),
mem AS (SELECT DISTINCT pool, metric, {grain} AS g, b AS brand FROM r2 WHERE pooled),
al AS (SELECT brand, pool, metric, g, hits, total FROM unp
       UNION ALL SELECT mem.brand, mem.pool, mem.metric, mem.g, pc.hits, pc.total FROM mem JOIN pc USING (pool, metric, g))
