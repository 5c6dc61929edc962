WITH {months},
brands AS (SELECT lower(brand) AS k, arg_max(coalesce(platform_code, '-'), line_no) AS code, arg_max(coalesce(platform, '-'), line_no) AS platform
           FROM brand_lookup GROUP BY 1)
SELECT 'schedule_facts' AS source_table, schedule_row_id AS row_id, unnest(list_filter([
    CASE WHEN NOT regexp_full_match(month_label, '[A-Za-z]+-[0-9]{4}') OR month_label IS NULL
           OR lower(split_part(month_label, '-', 1)) NOT IN (SELECT name FROM months) THEN 'month' END,
    CASE WHEN NOT exists (SELECT 1 FROM sites s WHERE s.platform IS NOT NULL
           AND s.site_name = trim(regexp_replace(site, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) THEN 'site' END,
    CASE WHEN attainment IS NULL THEN 'measure' END], lambda x: x IS NOT NULL)) AS "check"
FROM (SELECT DISTINCT * FROM schedule_facts)
UNION ALL
SELECT 'batch_results', batch_id, unnest(list_filter([
    CASE WHEN site IS NULL OR site NOT IN (SELECT site_code FROM sites WHERE site_code IS NOT NULL) THEN 'site' END,
    CASE WHEN coalesce((SELECT code FROM brands WHERE k = lower(brand)), '-') = '-' THEN 'brand' END,
    CASE WHEN status IS NULL THEN 'measure' END], lambda x: x IS NOT NULL))
FROM (SELECT DISTINCT * FROM batch_results)
UNION ALL
SELECT 'quality_issues', record_id, unnest(list_filter([
    CASE WHEN NOT regexp_full_match(month_label, '[A-Za-z]+-[0-9]{4}') OR month_label IS NULL
           OR lower(split_part(month_label, '-', 1)) NOT IN (SELECT name FROM months) THEN 'month' END,
    CASE WHEN coalesce((SELECT platform FROM brands WHERE k = lower(brand)), '-') = '-' THEN 'brand' END], lambda x: x IS NOT NULL))
FROM (SELECT DISTINCT * FROM quality_issues)
UNION ALL
SELECT 'supplier_deliveries', delivery_id, unnest(list_filter([
    CASE WHEN receipt_month IS NULL OR lower(receipt_month) NOT IN (SELECT name FROM months)
           OR NOT regexp_full_match(substr(coalesce(receipt_year, ''), 1, 4), '[0-9]{4}') THEN 'month' END,
    CASE WHEN TRY_CAST(otif AS DECIMAL(38,6)) IS NULL OR TRY_CAST(total_deliveries AS DECIMAL(38,6)) IS NULL THEN 'measure' END], lambda x: x IS NOT NULL))
FROM (SELECT DISTINCT * FROM supplier_deliveries)
UNION ALL
SELECT 'safety_facts', safety_row_id, unnest(list_filter([
    CASE WHEN site_id IS NULL OR site_id = 'TBC' OR (site_id <> '0000-0000'
           AND site_id NOT IN (SELECT site_id FROM sites WHERE site_id IS NOT NULL)) THEN 'site' END,
    CASE WHEN property_code IS NULL OR property_code = 'TBC' OR (property_code <> '0000'
           AND property_code NOT IN (SELECT property_code FROM sites WHERE property_code IS NOT NULL)) THEN 'property' END], lambda x: x IS NOT NULL))
FROM (SELECT DISTINCT * FROM safety_facts)
