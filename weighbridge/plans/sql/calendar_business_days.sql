WITH days AS (
    SELECT *, EXISTS (FROM holidays WHERE holiday_date = calendar_date) AS closed FROM {{ledger_days}}
)
SELECT calendar_date, isodow(calendar_date) - 1 AS weekday_no, dayname(calendar_date) AS weekday_name,
       weekday_name[1] || repeat(chr(8203), weekday_no) AS weekday_initial,
       strftime(calendar_date, '%Y%m%d')::BIGINT AS date_key, calendar_date - DATE '2021-11-03' AS day_offset,
       day_offset > 0 AS is_after_today, weekday_no < 5 AS is_weekday, closed AS is_holiday,
       is_weekday AND NOT closed AS is_business_day,
       CASE WHEN closed THEN 'Holiday' WHEN is_weekday THEN 'Weekday' ELSE 'Weekend' END AS day_type,
       count(*) FILTER (isodow(calendar_date) < 6 AND NOT closed) OVER (ORDER BY calendar_date) AS running_workdays
FROM days
