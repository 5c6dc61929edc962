-- The newest capture of each widget (NULLs equal), newest captured_at then capture_id.
latest AS (
  SELECT * FROM scorecard_captures
  QUALIFY row_number() OVER (PARTITION BY source, kpi, period, widget, title, scope, category, horizon
                             ORDER BY captured_at DESC, capture_id DESC) = 1
)
