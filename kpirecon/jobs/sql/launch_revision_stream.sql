WITH d AS (SELECT DISTINCT launch_id, modified_at, brand, dc_plan_date, sales_plan_date, dc_status, launch_status FROM launches),
c AS (SELECT launch_id, count(DISTINCT modified_at) AS revisions FROM d GROUP BY launch_id)
SELECT d.*, c.revisions FROM d JOIN c USING (launch_id)
QUALIFY row_number() OVER (PARTITION BY d.launch_id ORDER BY d.modified_at DESC) = 1
