-- Safety values per reported category for 2024-10: sites scoped by substring, facts in both lists.
holders AS (SELECT DISTINCT kpi, period, scope, category FROM r WHERE kpi IN ('sif_incidents', 'sif_controls', 'sif_reporting')),
lab AS (SELECT DISTINCT category AS label FROM holders),
sm AS (
  SELECT l.label, t.site_id, coalesce(t.property_code, '0000') AS prop FROM lab l JOIN sites t
    ON l.label = 'WW' OR contains(t.site_cluster, l.label) OR contains(t.site_name, l.label) OR contains(t.region, l.label)
),
ids AS (SELECT label, site_id AS id FROM sm WHERE site_id <> 'TBC'
        UNION SELECT label, '0000-0000' FROM lab),
props AS (SELECT label, prop FROM sm WHERE prop <> 'TBC'
          UNION SELECT label, '0000' FROM lab),
f AS (
  SELECT i.label, sf.* FROM safety_facts sf
  JOIN ids i ON sf.site_id = i.id
  JOIN props p ON p.label = i.label AND sf.property_code = p.prop
  WHERE sf.reporting_date BETWEEN DATE '2024-01-01' AND DATE '2024-10-02'
),
sums AS (
  SELECT l.label,
    sum(f.incidents) FILTER (WHERE f.reporting_date >= DATE '2024-10-01') AS inc,
    sum(f.incidents_ytd) AS inc_y,
    sum(f.controlled) FILTER (WHERE f.reporting_date >= DATE '2024-10-01') AS c,
    sum(f.reported) FILTER (WHERE f.reporting_date >= DATE '2024-10-01') AS rp,
    sum(f.controlled_ytd) AS cy, sum(f.reported_ytd) AS ry
  FROM lab l LEFT JOIN f ON f.label = l.label GROUP BY l.label
),
vals AS (
  SELECT label,
    CAST(inc_y AS VARCHAR) AS inc_ytd, CAST(inc AS VARCHAR) AS inc_mtd,
    CASE WHEN c IS NULL OR rp IS NULL OR cy IS NULL OR ry IS NULL THEN NULL
         WHEN ry = 0 THEN CASE WHEN cy = 0 THEN 100.0 ELSE 0.0 END ELSE 100.0 * cy / ry END AS pct_ytd,
    CASE WHEN c IS NULL OR rp IS NULL THEN NULL
         WHEN rp = 0 THEN CASE WHEN c = 0 THEN 100.0 ELSE 0.0 END ELSE 100.0 * c / rp END AS pct_mtd,
    CASE WHEN c IS NULL OR rp IS NULL OR cy IS NULL OR ry IS NULL THEN NULL
         WHEN ry = 0 THEN 0.0 ELSE cy / ry END AS q_ytd,
    CASE WHEN c IS NULL OR rp IS NULL THEN NULL WHEN rp = 0 THEN 0.0 ELSE c / rp END AS q_mtd
  FROM sums
),
safety_src AS (
  SELECT h.kpi, h.period, h.scope, h.category, x.horizon,
    CASE h.kpi
      WHEN 'sif_incidents' THEN CASE x.horizon WHEN 'YTD' THEN v.inc_ytd ELSE v.inc_mtd END
      WHEN 'sif_controls' THEN CAST(round(CASE x.horizon WHEN 'YTD' THEN v.pct_ytd ELSE v.pct_mtd END, 6) AS VARCHAR)
      ELSE CAST(round(CASE x.horizon WHEN 'YTD' THEN v.q_ytd ELSE v.q_mtd END, 6) AS VARCHAR)
    END AS value_text
  FROM holders h JOIN vals v ON v.label = h.category CROSS JOIN (VALUES ('YTD'), ('MTD')) x(horizon)
),
safety_c AS (
  SELECT s.kpi, s.period, s.scope, s.category, s.horizon,
    CASE WHEN rr.raw = 'No Data' THEN 'No Data' ELSE coalesce(s.value_text, 'N/A') END AS raw
  FROM safety_src s LEFT JOIN r rr ON rr.kpi = s.kpi AND rr.period = s.period AND rr.scope = s.scope
                                   AND rr.category = s.category AND rr.horizon = s.horizon
)
