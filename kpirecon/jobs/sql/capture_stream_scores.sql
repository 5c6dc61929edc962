WITH rows AS (
  SELECT * FROM ({job:extract_marker_cards})
  UNION ALL SELECT * FROM ({job:extract_offset_cards})
  UNION ALL SELECT * FROM ({job:extract_tiles})
  UNION ALL SELECT * FROM ({job:flatten_scorecards})
)
SELECT r.capture_id, r.source, r.kpi, r.period, r.scope, r.category, r.horizon, r.raw
FROM rows r JOIN scorecard_captures c ON c.capture_id = r.capture_id
QUALIFY row_number() OVER (PARTITION BY r.source, r.kpi, r.period, r.scope, r.category, r.horizon
                           ORDER BY c.captured_at DESC, r.capture_id DESC) = 1
