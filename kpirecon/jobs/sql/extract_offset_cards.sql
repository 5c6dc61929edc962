WITH {latest_captures},
c AS (
  SELECT capture_id, source, kpi, period, string_split(content, chr(10)) AS lines,
         CASE WHEN title = 'OTIF by Region' THEN ['WW', 'NA', 'EMEA', 'APAC', 'LATAM']
              WHEN starts_with(title, 'Failure Modes ') THEN ['Materials', 'Capacity', 'Quality', 'Planning', 'Logistics']
         END AS labels,
         CASE WHEN title = 'OTIF by Region' THEN '' ELSE string_split(title, ' ')[-1] END AS scope
  FROM latest WHERE widget = 'offset_card'
),
l AS (SELECT capture_id, source, kpi, period, lines, scope, unnest(labels) AS label FROM c WHERE labels IS NOT NULL),
p AS (SELECT *, list_position(lines, label) AS pos FROM l)
SELECT capture_id, source, kpi, period, scope, label AS category, 'YTD' AS horizon, lines[pos + 2] AS raw
FROM p WHERE pos > 0 AND pos + 2 <= len(lines)
UNION ALL
SELECT capture_id, source, kpi, period, scope, label, 'MTD', lines[pos + 3]
FROM p WHERE pos > 0 AND pos + 3 <= len(lines)
