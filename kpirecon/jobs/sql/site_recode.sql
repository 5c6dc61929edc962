WITH s AS (SELECT DISTINCT site, trim(regexp_replace(site, '[\s\pZ\x{85}]+', ' ', 'g')) AS clean_site FROM schedule_facts)
SELECT s.site, s.clean_site, t.platform, t.display_name FROM s LEFT JOIN sites t ON s.clean_site = t.site_name
