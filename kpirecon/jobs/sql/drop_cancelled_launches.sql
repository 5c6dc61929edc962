SELECT launch_id, modified_at, on_hold, plan_cancelled FROM launches
WHERE on_hold IS NOT NULL AND plan_cancelled IS NOT NULL AND upper(trim(on_hold)) <> 'TRUE' AND upper(trim(plan_cancelled)) <> 'TRUE'
