SELECT 'worldwide_trend' AS target, '202410' AS period, true AS gate_open,
       (SELECT count(*) FROM ({job:otl_worldwide_trend}) WHERE fiscal_month = '202410') AS rows_written
UNION ALL SELECT 'worldwide_ytd', '202410', true,
       (SELECT count(*) FROM ({job:otl_worldwide_ytd}) WHERE fiscal_month = '202410')
UNION ALL SELECT 'brand_trend', '202410', true,
       (SELECT count(*) FROM ({job:otl_brand_trend}) WHERE fiscal_month = '202410')
UNION ALL SELECT 'brand_ytd', '202410', true,
       (SELECT count(*) FROM ({job:otl_brand_ytd}) WHERE fiscal_month = '202410')
UNION ALL SELECT 'country_monthly', '202410', true,
       (SELECT count(*) FROM ({job:otl_country_monthly}) WHERE fiscal_month = '202410')
