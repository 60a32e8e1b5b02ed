WITH months AS (
    SELECT account, group_name, month_start, (month_start - INTERVAL 1 YEAR)::DATE AS year_before,
           sum(ac) AS ac, sum(fc) AS fc
    FROM {{compared_rows}} GROUP BY ALL
), days AS (
    SELECT first_day, unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT month_start AS first_day FROM months UNION SELECT year_before FROM months)
), lengths AS (
    SELECT first_day, count(*) FILTER (isodow(day) < 6 AND holiday_date IS NULL)::INT AS n
    FROM days LEFT JOIN holidays ON day = holiday_date GROUP BY ALL
)
SELECT m.account, m.group_name, m.month_start, now.n AS business_days, earlier.n AS py_business_days,
       m.ac / nullif(now.n, 0) AS ac_per_day, m.fc / nullif(now.n, 0) AS fc_per_day,
       p.ac / nullif(earlier.n, 0) AS py_per_day
FROM months m
JOIN lengths now ON now.first_day = m.month_start
JOIN lengths earlier ON earlier.first_day = m.year_before
LEFT JOIN months p ON p.account = m.account AND p.group_name = m.group_name AND p.month_start = m.year_before
