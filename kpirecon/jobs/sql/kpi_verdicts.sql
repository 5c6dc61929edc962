WITH v AS ({job:validate_all_kpis}),
f AS (SELECT kpi, CAST(count(*) FILTER (WHERE status <> 'match') AS BIGINT) AS failures FROM v GROUP BY kpi)
SELECT kpi, failures, failures > 0 AS flagged, (SELECT max(failures) > 0 FROM f) AS run_flagged FROM f
