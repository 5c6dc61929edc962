WITH {months},
facts AS (
  SELECT make_date(CAST(substr(s.month_label, length(s.month_label) - 3) AS INTEGER), mo.m, 1) AS month,
         trim(regexp_replace(s.site, '[\s\pZ\x{85}]+', ' ', 'g')) AS clean_site, s.attainment
  FROM schedule_facts s
  JOIN months mo ON regexp_matches(s.month_label, '^[A-Za-z]+-[0-9]{4}$')
                AND lower(split_part(s.month_label, '-', 1)) = mo.name
),
agg AS (
  SELECT strftime(f.month, '%Y%m') AS month, t.platform AS category, sum(f.attainment) AS s, count(f.attainment) AS c
  FROM facts f JOIN sites t ON f.clean_site = t.site_name WHERE t.platform IS NOT NULL GROUP BY ALL
)
SELECT month, category, CAST(CASE WHEN c > 0 THEN round_even(100 * s / c, 1) ELSE 0.0 END AS DOUBLE) AS value,
       printf('%.1f%%', CASE WHEN c > 0 THEN round_even(100 * s / c, 1) ELSE 0.0 END) AS raw
FROM agg
