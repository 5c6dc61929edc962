WITH brand_map AS (
  SELECT lower(brand) AS k, platform_code FROM brand_lookup
  QUALIFY row_number() OVER (PARTITION BY lower(brand) ORDER BY line_no DESC) = 1
),
rows AS (
  SELECT DISTINCT b.batch_id, b.reporting_month, t.display_name AS category, b.status
  FROM (SELECT DISTINCT * FROM batch_results) b
  JOIN brand_map m ON lower(b.brand) = m.k
  JOIN sites t ON b.site = t.site_code
  WHERE upper(m.platform_code) = 'LM' AND b.reporting_month BETWEEN 202401 AND 202410
),
agg AS (
  SELECT category,
         count(*) FILTER (WHERE status = 'Attained') h_y, count(status) n_y,
         count(*) FILTER (WHERE status = 'Attained' AND reporting_month = 202410) h_m,
         count(status) FILTER (WHERE reporting_month = 202410) n_m
  FROM rows GROUP BY category
),
lng AS (
  SELECT category, 'YTD' AS horizon, h_y AS h, n_y AS n FROM agg
  UNION ALL SELECT category, 'MTD', h_m, n_m FROM agg
),
q AS (SELECT *, (1000 * h) // greatest(n, 1) AS q, (1000 * h) % greatest(n, 1) AS r FROM lng)
SELECT category, horizon,
       CASE WHEN n = 0 THEN 0.0
            ELSE (CASE WHEN 2 * r > n THEN q + 1 WHEN 2 * r = n THEN q + q % 2 ELSE q END) / 10.0 END AS value,
       printf('%.1f%%', CASE WHEN n = 0 THEN 0.0
            ELSE (CASE WHEN 2 * r > n THEN q + 1 WHEN 2 * r = n THEN q + q % 2 ELSE q END) / 10.0 END) AS raw
FROM q
