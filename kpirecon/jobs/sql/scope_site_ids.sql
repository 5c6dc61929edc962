WITH lab AS (SELECT category AS label FROM ({job:flatten_scorecards}) p WHERE category <> 'L2 Not Available'
             UNION SELECT unnest(['WW', 'NA', 'EMEA', 'APAC', 'LATAM'])),
texts AS (SELECT site_id, unnest([site_cluster, site_name, region]) AS name FROM sites)
SELECT label, site_id, bool_or(label = 'WW' OR contains(name, label)) AS same_case
FROM lab JOIN texts ON label = 'WW' OR contains(lower(name), lower(label))
WHERE site_id IS NOT NULL GROUP BY label, site_id
UNION ALL SELECT label, '0000-0000', true FROM lab
