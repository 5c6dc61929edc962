WITH {launch_rows},
c AS (SELECT metric, count(*) FILTER (WHERE hit) AS hits, count(*) AS total FROM rows
      WHERE counted AND original_record = 1 AND plan_date >= DATE '2024-01-01' GROUP BY metric)
SELECT metric || '-WW' AS metric, '202410' AS fiscal_month, hits, total,
       CAST(((2000 * hits + total) // (2 * total)) / 10.0 AS DECIMAL(13,1)) AS rate, DATE '2024-11-14' AS snapshot_date
FROM c
