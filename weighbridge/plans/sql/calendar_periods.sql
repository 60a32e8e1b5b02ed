SELECT calendar_date, year(calendar_date) AS year_no, year_no - 2021 AS year_offset, year_offset < 0 AS year_completed,
       quarter(calendar_date) AS quarter_no, 'Q' || quarter_no AS quarter_name,
       min(calendar_date) OVER quarters AS quarter_start, max(calendar_date) OVER quarters AS quarter_end,
       quarter_name || ' ' || year_no AS quarter_label, year_no * 10 + quarter_no AS quarter_key,
       date_diff('quarter', DATE '2021-11-03', calendar_date) AS quarter_offset,
       quarter_offset < 0 AS quarter_completed, month(calendar_date) AS month_no,
       date_trunc('month', calendar_date)::DATE AS month_start, last_day(calendar_date) AS month_end,
       strftime(calendar_date, '%b %Y') AS month_label, year_no * 100 + month_no AS month_key,
       date_diff('month', DATE '2021-11-03', calendar_date) AS month_offset, month_offset < 0 AS month_completed,
       monthname(calendar_date) AS month_name, month_name[1:3] AS month_short,
       month_name[1] || repeat(chr(8203), month_no) AS month_initial, day(calendar_date) AS day_of_month
FROM {{ledger_days}}
WINDOW quarters AS (PARTITION BY year(calendar_date), quarter(calendar_date))
