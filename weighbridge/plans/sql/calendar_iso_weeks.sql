WITH days AS (
    SELECT *, isoyear(calendar_date) AS y, least(4, (week(calendar_date) + 12) // 13) AS q FROM {{ledger_days}}
)
SELECT calendar_date, week(calendar_date) AS week_no, calendar_date - (isodow(calendar_date) - 1)::INT AS week_start,
       week_start + 6 AS week_end, printf('W%02d %d', week_no, y) AS week_label, y * 100 + week_no AS week_key,
       (week_start - DATE '2021-11-01') // 7 AS week_offset, week_offset < 0 AS week_completed,
       y AS iso_year, y - 2021 AS iso_year_offset, 'Q' || q AS iso_quarter, printf('Q%d %d', q, y) AS iso_quarter_label,
       y * 10 + q AS iso_quarter_key, (y - 2021) * 4 + q - 4 AS iso_quarter_offset
FROM days
