WITH months AS (
    SELECT *, date_diff('month', DATE '2020-07-01', month_start) AS x, month(month_start) AS season FROM {{id_months}}
), centred AS (
    SELECT *, avg(x) OVER seasons AS mean_x, avg(ac) OVER seasons AS mean_y, count(*) OVER seasons AS seen
    FROM months WHERE x < 0 AND ac IS NOT NULL WINDOW seasons AS (PARTITION BY series_id, season)
), slopes AS (
    SELECT series_id, regr_slope(ac - mean_y, x - mean_x) AS slope
    FROM centred GROUP BY 1 HAVING count(DISTINCT season) FILTER (seen >= 2) = 12
), fitted AS (
    SELECT DISTINCT series_id, make_date(2020 + (season < 7)::INT, season, 1) AS month_start,
           mean_y + slope * ((season + 5) % 12 - mean_x) AS baseline
    FROM centred JOIN slopes USING (series_id)
)
SELECT series_id, month_start, baseline, ac, fc FROM fitted LEFT JOIN months USING (series_id, month_start)
