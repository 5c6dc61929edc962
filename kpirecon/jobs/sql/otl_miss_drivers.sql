WITH {launch_rows},
r AS (
  SELECT metric || '-WW' AS metric, fm AS fiscal_month, NOT hit AS missed,
         coalesce(upper(trim(brand)), '') AS brand, coalesce(upper(trim(country_code)), '') AS country_code,
         CASE source_system WHEN '[Mfg Northgate]' THEN 'NORTHGATE' WHEN '[Mfg Harrow]' THEN 'HARROW'
              WHEN '[Mfg Eastvale]' THEN 'EASTVALE' WHEN '[Mfg Lindell]' THEN 'LINDELL'
              WHEN '[Mfg Corran]' THEN 'CORRAN' ELSE coalesce(source_system, '') END AS source_system
  FROM rows WHERE counted AND original_record = 1
),
month AS (SELECT metric, fiscal_month, count(*) AS n, count(*) FILTER (missed) AS m FROM r GROUP BY ALL),
slices AS (
  SELECT metric, fiscal_month, brand, country_code, source_system, count(*) AS total, count(*) FILTER (missed) AS misses,
         grouping(brand) + grouping(country_code) + grouping(source_system) AS unused
  FROM r GROUP BY metric, fiscal_month, CUBE (brand, country_code, source_system)
),
e AS (SELECT *, misses * n - total * m AS scaled FROM slices JOIN month USING (metric, fiscal_month) WHERE unused < 3)
SELECT metric, fiscal_month,
       CAST(row_number() OVER (PARTITION BY metric, fiscal_month ORDER BY scaled DESC, unused DESC, brand NULLS FIRST,
                               country_code NULLS FIRST, source_system NULLS FIRST) AS INT) AS rank,
       brand, country_code, source_system, total, misses,
       CAST((2000000 * scaled + n) // (2 * n) / 1000000.0 AS DECIMAL(18,6)) AS excess
FROM e WHERE scaled > 0 QUALIFY rank <= 20
