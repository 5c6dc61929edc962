WITH brand_map AS (
  SELECT lower(brand) AS k, platform_code, platform FROM brand_lookup
  QUALIFY row_number() OVER (PARTITION BY lower(brand) ORDER BY line_no DESC) = 1
)
SELECT b.brand, m.platform_code, m.platform FROM (SELECT DISTINCT brand FROM batch_results) b
LEFT JOIN brand_map m ON lower(b.brand) = m.k
