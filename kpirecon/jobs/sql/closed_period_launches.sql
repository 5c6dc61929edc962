SELECT launch_id, modified_at, dc_plan_date, original_record FROM launches
WHERE dc_plan_date < DATE '2024-11-01' AND original_record = 1
