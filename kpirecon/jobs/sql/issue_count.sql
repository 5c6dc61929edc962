WITH {months},
brand_map AS (
  SELECT lower(brand) AS k, platform FROM brand_lookup
  QUALIFY row_number() OVER (PARTITION BY lower(brand) ORDER BY line_no DESC) = 1
),
rows AS (
  SELECT make_date(CAST(substr(q.month_label, length(q.month_label) - 3) AS INTEGER), mo.m, 1) AS month, q.issue_id
  FROM quality_issues q
  JOIN months mo ON regexp_matches(q.month_label, '^[A-Za-z]+-[0-9]{4}$') AND lower(split_part(q.month_label, '-', 1)) = mo.name
  JOIN brand_map b ON lower(q.brand) = b.k
  WHERE b.platform IN ('Large Molecule', 'Small Molecule') AND upper(trim(q.exception_level)) = 'LEVEL 2'
),
y AS (SELECT * FROM rows WHERE month BETWEEN DATE '2024-01-01' AND DATE '2024-10-01'),
vals AS (
  SELECT 'YTD' AS horizon, count(DISTINCT issue_id) + max(CASE WHEN issue_id IS NULL THEN 1 ELSE 0 END) AS v FROM y
  UNION ALL
  SELECT 'MTD', count(DISTINCT issue_id) + max(CASE WHEN issue_id IS NULL THEN 1 ELSE 0 END) FROM y WHERE month = DATE '2024-10-01'
)
SELECT 'LM & SM' AS category, horizon, CAST(coalesce(v, 0) AS BIGINT) AS value, CAST(coalesce(v, 0) AS VARCHAR) AS raw FROM vals
