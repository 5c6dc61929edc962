WITH lab AS (SELECT category AS label FROM ({job:flatten_scorecards}) p WHERE category <> 'L2 Not Available' UNION SELECT 'WW'),
{scoped_safety}
SELECT DISTINCT label, safety_row_id FROM f
