-- Current live launch revisions as one row per metric, closed months up to 2024-10.
cur AS (SELECT * FROM launches QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY modified_at DESC) = 1),
live AS (
  SELECT * FROM cur WHERE on_hold IS NOT NULL AND plan_cancelled IS NOT NULL
    AND upper(trim(on_hold)) <> 'TRUE' AND upper(trim(plan_cancelled)) <> 'TRUE'
),
m AS (
  SELECT 'OTL-DC' AS metric, dc_plan_date AS plan_date, coalesce(upper(trim(dc_status)) = 'ON-TIME', false) AS hit,
         true AS counted, brand, pool, country_code, country_name, source_system, original_record FROM live
  UNION ALL
  SELECT 'OTL-G15', sales_plan_date, coalesce(upper(trim(launch_status)) = 'ON-TIME', false),
         coalesce(g15 = 'Yes', false), brand, pool, country_code, country_name, source_system, original_record FROM live
),
rows AS (SELECT *, strftime(plan_date, '%Y%m') AS fm FROM m WHERE plan_date < DATE '2024-11-01')
