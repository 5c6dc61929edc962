WITH {launch_rows},
c AS (SELECT metric, fm, upper(trim(country_code)) AS cc, country_name, count(*) FILTER (WHERE hit) AS hits, count(*) AS total
      FROM rows WHERE counted AND original_record = 1 GROUP BY ALL)
SELECT CASE metric WHEN 'OTL-DC' THEN 'On-Time Launch (DC)' ELSE 'On-Time Launch (G15)' END AS kpi_name,
       fm AS fiscal_month, cc AS country_code, country_name, CAST(100 * hits AS DECIMAL(13,0)) AS hits_x100, total,
       CAST(((20000 * hits + total) // (2 * total)) / 100.0 AS DECIMAL(13,2)) AS rate,
       '' AS item_name, 'Green: >= target' AS target_interpretation, '%' AS uom, 'month' AS frequency
FROM c
