WITH {launch_rows}
SELECT launch_id,
  regexp_replace(upper(regexp_replace(coalesce(material_number, '-1'), '[^A-Za-z0-9]', '', 'g')), '^0+', '') AS sku,
  coalesce(sku_count, 0) AS sku_count,
  CASE source_system WHEN '[Mfg Northgate]' THEN 'NORTHGATE' WHEN '[Mfg Harrow]' THEN 'HARROW' WHEN '[Mfg Eastvale]' THEN 'EASTVALE'
    WHEN '[Mfg Lindell]' THEN 'LINDELL' WHEN '[Mfg Corran]' THEN 'CORRAN' ELSE source_system END AS source_system,
  upper(trim(country_code)) AS country_code, brand, original_record,
  strftime(dc_plan_date, '%Y%m') AS dc_month, strftime(sales_plan_date, '%Y%m') AS sales_month,
  coalesce(upper(trim(dc_status)) = 'ON-TIME', false) AS dc_on_time,
  coalesce(upper(trim(launch_status)) = 'ON-TIME', false) AS launch_on_time
FROM live
