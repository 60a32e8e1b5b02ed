-- Actual and forecast per series id and month.
SELECT series_id, month_start, sum(ac) AS ac, sum(fc) AS fc, bool_or(scenario = 'AC') AS any_actuals
FROM {{compared_rows}} WHERE series_id IS NOT NULL GROUP BY ALL
