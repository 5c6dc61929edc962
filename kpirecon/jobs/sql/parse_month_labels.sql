WITH {months},
l AS (SELECT month_label FROM schedule_facts UNION SELECT month_label FROM quality_issues)
SELECT l.month_label,
  CASE WHEN regexp_matches(l.month_label, '^[A-Za-z]+-[0-9]{4}$') AND mo.m IS NOT NULL
       THEN make_date(CAST(substr(l.month_label, length(l.month_label) - 3) AS INTEGER), mo.m, 1) END AS month_start
FROM l LEFT JOIN months mo ON lower(split_part(l.month_label, '-', 1)) = mo.name
