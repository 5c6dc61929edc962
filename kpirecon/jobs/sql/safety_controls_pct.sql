WITH lab AS (SELECT DISTINCT category AS label FROM ({job:flatten_scorecards}) p
             WHERE p.period = '202410' AND p.kpi = 'sif_controls'),
{scoped_safety},
g AS (SELECT * FROM f WHERE reporting_date BETWEEN DATE '2024-01-01' AND DATE '2024-10-02'),
sums AS (
  SELECT l.label,
    sum(g.incidents) FILTER (WHERE g.reporting_date >= DATE '2024-10-01') AS inc,
    sum(coalesce(g.incidents, 0)) FILTER (WHERE g.reporting_date >= DATE '2024-10-01') AS inc0,
    sum(g.incidents_ytd) AS inc_y, sum(coalesce(g.incidents_ytd, 0)) AS inc_y0,
    sum(g.controlled) FILTER (WHERE g.reporting_date >= DATE '2024-10-01') AS c,
    sum(g.reported) FILTER (WHERE g.reporting_date >= DATE '2024-10-01') AS rp,
    sum(g.controlled_ytd) AS cy, sum(g.reported_ytd) AS ry
  FROM lab l LEFT JOIN g ON g.label = l.label GROUP BY l.label
)
SELECT label AS category, 'YTD' AS horizon, CASE WHEN c IS NULL OR rp IS NULL OR cy IS NULL OR ry IS NULL THEN NULL WHEN ry = 0 THEN CASE WHEN cy = 0 THEN 100.0 ELSE 0.0 END ELSE 100.0 * cy / ry END AS value FROM sums
UNION ALL SELECT label, 'MTD', CASE WHEN c IS NULL OR rp IS NULL THEN NULL WHEN rp = 0 THEN CASE WHEN c = 0 THEN 100.0 ELSE 0.0 END ELSE 100.0 * c / rp END FROM sums
