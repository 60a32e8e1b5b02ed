WITH sided AS (
    SELECT *, CASE WHEN ac > fc THEN 'over' ELSE 'under' END AS direction
    FROM {{id_months}} WHERE round(ac - fc, 4) <> 0
), marked AS (
    SELECT *, (lag(direction) OVER months = direction
               AND lag(month_start) OVER months + INTERVAL 1 MONTH = month_start) IS NOT TRUE AS begins
    FROM sided WINDOW months AS (PARTITION BY series_id ORDER BY month_start)
), runs AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY series_id ORDER BY month_start) AS run FROM marked
)
SELECT series_id, min(month_start) AS first_month, max(month_start) AS last_month, direction,
       count(*)::INT AS month_count, sum(ac - fc) AS var_fc, last_month = '2021-10-01' AS ongoing
FROM runs GROUP BY series_id, run, direction HAVING count(*) >= 3
