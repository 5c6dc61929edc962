WITH {launch_rows_through_2024_11},
c AS (SELECT metric, fm, count(*) FILTER (WHERE hit) AS hits, count(*) AS total FROM rows
      WHERE counted AND original_record = 1 GROUP BY metric, fm),
days AS (SELECT calendar_date, strftime(calendar_date - INTERVAL 1 MONTH, '%Y%m') AS period FROM close_calendar
         WHERE calendar_date = month_start_date + 10 AND year(calendar_date) = 2024)
SELECT c.metric || '-WW' AS metric, c.fm AS fiscal_month, c.hits, c.total,
       CAST(((2000 * c.hits + c.total) // (2 * c.total)) / 10.0 AS DECIMAL(13,1)) AS rate,
       d.calendar_date AS snapshot_date
FROM c JOIN days d ON d.period = c.fm
