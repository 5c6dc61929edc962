WITH shown AS (
  SELECT * FROM ({all_captures:extract_marker_cards})
  UNION ALL SELECT * FROM ({all_captures:extract_offset_cards})
  UNION ALL SELECT * FROM ({all_captures:extract_tiles})
  UNION ALL SELECT * FROM ({all_captures:flatten_scorecards})
),
c AS (
  SELECT capture_id, captured_at, min(capture_id) OVER w AS widget_id, row_number() OVER o AS n, lead(captured_at) OVER o AS next_at
  FROM scorecard_captures
  WINDOW w AS (PARTITION BY source, kpi, period, widget, title, scope, category, horizon),
         o AS (PARTITION BY source, kpi, period, widget, title, scope, category, horizon ORDER BY captured_at, capture_id)
),
-- Captures in a row with the same text have the same difference of the two numbers.
runs AS (
  SELECT s.*, c.* EXCLUDE capture_id,
         n - row_number() OVER (PARTITION BY widget_id, s.source, kpi, period, scope, category, horizon, raw ORDER BY n) AS run
  FROM shown s JOIN c USING (capture_id)
)
SELECT source, kpi, period, scope, category, horizon, arg_min(capture_id, n) AS first_capture_id, raw,
       min(captured_at) AS valid_from, list(next_at ORDER BY n DESC)[1] AS valid_to, count(*) AS captures
FROM runs GROUP BY widget_id, source, kpi, period, scope, category, horizon, raw, run
