SELECT calendar_date, month_start_date, fiscal_period,
       strftime(calendar_date - INTERVAL 1 MONTH, '%Y%m') AS period
FROM close_calendar WHERE calendar_date = month_start_date + 10
