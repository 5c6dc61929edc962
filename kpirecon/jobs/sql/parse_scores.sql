WITH s AS ({job:capture_ingest_scores}),
d AS (SELECT DISTINCT raw FROM s),
k AS (SELECT raw, {kind:raw} AS kind FROM d)
SELECT raw, kind, CASE WHEN kind = 'sentinel' THEN raw END AS sentinel,
       CASE WHEN kind = 'number' THEN CAST(trim(split_part(raw, '%', 1)) AS DECIMAL(18,6)) END AS value,
       contains(raw, '.') AS has_fraction
FROM k
