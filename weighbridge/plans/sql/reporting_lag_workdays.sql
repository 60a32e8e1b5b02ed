WITH lines AS (
    SELECT *, received_at::DATE AS received_day FROM {{delivery_lines}} WHERE is_closed
), waits AS (
    SELECT *, unnest(generate_series(month_start + INTERVAL 1 MONTH, received_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT month_start, received_day FROM lines)
), lags AS (
    SELECT month_start, received_day, count(*) AS lag
    FROM waits ANTI JOIN holidays ON day = holiday_date WHERE isodow(day) < 6 GROUP BY ALL
)
SELECT entity_key, fiscal_year, count(*) AS line_count, avg(coalesce(lag, 0)) AS mean_lag,
       max(coalesce(lag, 0)) AS max_lag, count(*) FILTER (lag > 10) AS late_lines,
       sum(tons) FILTER (lag > 10) AS late_tons
FROM lines LEFT JOIN lags USING (month_start, received_day) GROUP BY ALL
