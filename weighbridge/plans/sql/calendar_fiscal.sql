WITH starts AS (
    SELECT *, make_date(year(calendar_date) - (month(calendar_date) < start_month)::INT, start_month, 1) AS first_day
    FROM (FROM {{ledger_days}} UNION SELECT DATE '2021-11-03'), (SELECT unnest(range(1, 13))::INT AS start_month)
), days AS (
    SELECT *, year(first_day + INTERVAL 1 YEAR - INTERVAL 1 DAY) AS y,
           date_diff('month', first_day, calendar_date) + 1 AS p, (p + 2) // 3 AS q, calendar_date - first_day AS n,
           1 + len([1 FOR k IN range(1, n + 1) IF isodow(first_day + k::INT) = 1]) AS w
    FROM starts
)
SELECT d.calendar_date, start_month, 'FY' || d.y AS fiscal_year, printf('FQ%d %d', d.q, d.y) AS fiscal_quarter,
       d.y * 10 + d.q AS quarter_key, printf('FP%02d %d', d.p, d.y) AS fiscal_period, d.y * 100 + d.p AS period_key,
       printf('FW%02d %d', d.w, d.y) AS fiscal_week, d.y * 100 + d.w AS week_key, d.y - t.y AS fy_offset,
       d.y < t.y AS fy_completed, d.y = t.y AS is_current_fy, d.y = t.y AND d.q = t.q AS is_current_fq,
       d.y = t.y AND d.p = t.p AS is_current_fp, d.y = t.y AND d.w = t.w AS is_current_fw,
       year(d.calendar_date) = 2020 AND dayofyear(d.calendar_date) <= dayofyear(t.calendar_date) AS is_pytd,
       d.y = t.y - 1 AND d.n <= t.n AS is_pfytd
FROM days d JOIN days t USING (start_month)
WHERE t.calendar_date = '2021-11-03' AND d.calendar_date IN {{ledger_days}}
