SELECT * FROM launches QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY modified_at DESC) = 1
