WITH lab AS (SELECT category AS label FROM ({job:flatten_scorecards}) p WHERE category <> 'L2 Not Available' UNION SELECT 'WW'),
{scoped_safety}
SELECT l.label,
  list_sort(list(DISTINCT i.id)) AS site_ids,
  (SELECT list_sort(list(DISTINCT p.prop)) FROM props p WHERE p.label = l.label) AS property_codes
FROM lab l JOIN ids i ON i.label = l.label GROUP BY l.label
