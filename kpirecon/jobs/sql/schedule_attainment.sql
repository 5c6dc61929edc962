WITH {months},
facts AS (
  SELECT make_date(CAST(substr(s.month_label, length(s.month_label) - 3) AS INTEGER), mo.m, 1) AS month,
         trim(regexp_replace(s.site, '[\s\pZ\x{85}]+', ' ', 'g')) AS clean_site, s.attainment
  FROM schedule_facts s
  JOIN months mo ON regexp_matches(s.month_label, '^[A-Za-z]+-[0-9]{4}$')
                AND lower(split_part(s.month_label, '-', 1)) = mo.name
),
rows AS (
  SELECT f.month, t.platform AS category, f.attainment FROM facts f JOIN sites t ON f.clean_site = t.site_name
  WHERE t.platform IS NOT NULL AND f.month BETWEEN DATE '2024-01-01' AND DATE '2024-10-01'
),
agg AS (
  SELECT category, sum(attainment) s_y, count(attainment) c_y,
         sum(attainment) FILTER (WHERE month = DATE '2024-10-01') s_m,
         count(attainment) FILTER (WHERE month = DATE '2024-10-01') c_m
  FROM rows GROUP BY category
),
out AS (
  SELECT category, 'YTD' AS horizon, CASE WHEN c_y > 0 THEN round_even(100 * s_y / c_y, 1) ELSE 0.0 END AS value FROM agg
  UNION ALL
  SELECT category, 'MTD', CASE WHEN c_m > 0 THEN round_even(100 * s_m / c_m, 1) ELSE 0.0 END FROM agg
)
SELECT category, horizon, CAST(value AS DOUBLE) AS value, printf('%.1f%%', value) AS raw FROM out
