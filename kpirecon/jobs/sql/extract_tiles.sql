WITH {latest_captures}
SELECT capture_id, source, kpi, period, coalesce(scope, '') AS scope, category, horizon,
       split_part(content, chr(10), 1) AS raw
FROM latest WHERE widget = 'tile'
