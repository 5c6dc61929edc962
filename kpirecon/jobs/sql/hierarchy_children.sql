WITH u AS (
  SELECT region AS parent, 0 AS depth, 'sub_region' AS level, sub_region AS child FROM sites
  UNION ALL SELECT region, 1, 'site_cluster', site_cluster FROM sites
  UNION ALL SELECT region, 2, 'sub_cluster', sub_cluster FROM sites
  UNION ALL SELECT region, 3, 'country', country FROM sites
),
m AS (SELECT DISTINCT * FROM u WHERE parent IS NOT NULL AND child IS NOT NULL AND child NOT IN ('', 'none'))
SELECT parent, level, child FROM m
WHERE depth = (SELECT min(depth) FROM m m2 WHERE m2.parent = m.parent)
