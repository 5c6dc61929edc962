WITH p AS (SELECT DISTINCT period FROM kpi_specs)
SELECT p.period, substr(p.period, 1, 4) || lpad(CAST(g.m AS VARCHAR), 2, '0') AS month,
       g.m <= CAST(substr(p.period, 5, 2) AS INTEGER) AS elapsed
FROM p, range(1, 13) g(m)
UNION ALL SELECT period, '000000', false FROM p
