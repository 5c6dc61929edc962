-- Safety facts in scope of each label in lab(label): site and property lists matched independently.
sm AS (
  SELECT l.label, t.site_id, coalesce(t.property_code, '0000') AS prop FROM lab l JOIN sites t
    ON l.label = 'WW' OR contains(t.site_cluster, l.label) OR contains(t.site_name, l.label) OR contains(t.region, l.label)
),
ids AS (SELECT label, site_id AS id FROM sm WHERE site_id <> 'TBC'
        UNION SELECT label, '0000-0000' FROM lab),
props AS (SELECT label, prop FROM sm WHERE prop <> 'TBC'
          UNION SELECT label, '0000' FROM lab),
f AS (
  SELECT i.label, sf.* FROM safety_facts sf
  JOIN ids i ON sf.site_id = i.id
  JOIN props p ON p.label = i.label AND sf.property_code = p.prop
)
