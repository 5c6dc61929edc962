SELECT DISTINCT material_number,
  regexp_replace(upper(regexp_replace(coalesce(material_number, '-1'), '[^A-Za-z0-9]', '', 'g')), '^0+', '') AS sku
FROM launches
