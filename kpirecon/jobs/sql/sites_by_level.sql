SELECT DISTINCT region AS label, site_id FROM sites WHERE region IN ('NA', 'EMEA', 'APAC', 'LATAM')
