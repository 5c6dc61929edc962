WITH {latest_captures},
p AS (
  SELECT capture_id, source, period, CAST(content AS JSON) AS j FROM latest
  WHERE widget = 'payload' AND json_valid(content) AND json_type(CAST(content AS JSON)) = 'OBJECT'
),
k AS (SELECT capture_id, source, period, j, unnest(json_keys(j)) AS key FROM p),
v AS (
  SELECT capture_id, source, period, key, j -> key AS val,
         split_part(key, ':', 1) AS scope,
         CASE WHEN strpos(key, ':') > 0 THEN substr(key, strpos(key, ':') + 1) END AS kpi
  FROM k
),
obj AS (
  SELECT capture_id, source, period, scope, kpi, val, unnest(json_keys(val)) AS category
  FROM v WHERE json_type(val) = 'OBJECT'
),
entries AS (
  SELECT capture_id, source, period, scope, kpi, category,
         (val -> category) ->> 0 AS ytd, (val -> category) ->> 1 AS mtd FROM obj
  UNION ALL
  SELECT capture_id, source, period, scope, kpi, 'L2 Not Available', val ->> 0, val ->> 1
  FROM v WHERE json_type(val) = 'ARRAY'
)
SELECT capture_id, source, kpi, period, scope, category, 'YTD' AS horizon, ytd AS raw FROM entries
UNION ALL
SELECT capture_id, source, kpi, period, scope, category, 'MTD', mtd FROM entries
