WITH {latest_captures},
c AS (
  SELECT capture_id, source, kpi, period,
         list_filter(string_split(content, chr(10)), lambda x: x <> '' AND x <> chr(9)) AS lines
  FROM latest WHERE widget = 'marker_card'
),
nodata AS (SELECT * FROM c WHERE list_contains(lines, 'No scorecard data available')),
cards AS (SELECT * FROM c WHERE NOT list_contains(lines, 'No scorecard data available')),
idx AS (SELECT capture_id, lines, unnest(generate_series(1, len(lines))) AS i FROM cards WHERE len(lines) > 0),
sixes AS (SELECT capture_id, i FROM idx WHERE lines[i] = '6MT'),
entries AS (
  SELECT x.capture_id, x.source, x.kpi, x.period, x.lines, s.i AS pos,
         coalesce((SELECT min(t.i) FROM sixes t WHERE t.capture_id = s.capture_id AND t.i > s.i), len(x.lines) + 1) AS stop
  FROM sixes s JOIN cards x USING (capture_id) WHERE s.i > 1
),
vals AS (
  SELECT e.*, e.lines[e.pos - 1] AS category,
    (SELECT min(j.i) FROM idx j WHERE j.capture_id = e.capture_id AND j.i > e.pos AND j.i < e.stop AND j.lines[j.i] = 'YTD') AS y,
    (SELECT min(j.i) FROM idx j WHERE j.capture_id = e.capture_id AND j.i > e.pos AND j.i < e.stop AND j.lines[j.i] = 'CMonth') AS m
  FROM entries e
),
complete AS (
  SELECT *, lines[y + 1] AS ytd, lines[m + 1] AS mtd FROM vals
  WHERE y IS NOT NULL AND m IS NOT NULL AND y + 1 <= len(lines) AND m + 1 <= len(lines)
),
win AS (SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY capture_id, category ORDER BY pos DESC) = 1)
SELECT capture_id, source, kpi, period, '' AS scope, category, 'YTD' AS horizon, ytd AS raw FROM win
UNION ALL SELECT capture_id, source, kpi, period, '', category, 'MTD', mtd FROM win
UNION ALL SELECT capture_id, source, kpi, period, '', 'L2 Not Available', 'YTD', 'No Data' FROM nodata
UNION ALL SELECT capture_id, source, kpi, period, '', 'L2 Not Available', 'MTD', 'No Data' FROM nodata
