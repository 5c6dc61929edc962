-- Kind, sentinel, value and fraction flag of a raw score text.
CASE WHEN {raw} IN ('TBD', 'NA', 'No Data', 'N/A') THEN 'sentinel'
     WHEN regexp_matches(trim(split_part({raw}, '%', 1)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN 'number'
     ELSE 'invalid' END
