WITH cur AS (SELECT * FROM launches QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY modified_at DESC) = 1)
SELECT launch_id, 'null_flag' AS "check", modified_at FROM cur WHERE on_hold IS NULL OR plan_cancelled IS NULL
UNION ALL SELECT launch_id, 'null_original', modified_at FROM cur WHERE original_record IS NULL
UNION ALL SELECT launch_id, 'null_dc_plan', modified_at FROM cur WHERE dc_plan_date IS NULL
UNION ALL SELECT launch_id, 'null_sales_plan', modified_at FROM cur WHERE sales_plan_date IS NULL
UNION ALL SELECT launch_id, 'null_status', modified_at FROM cur WHERE dc_status IS NULL OR launch_status IS NULL
