SELECT year_type, year_no, month_no * is_month AS month_no, depth, account, group_name, series,
       sum(ac) AS ac, sum(fc) AS fc, sum(py) AS py, bool_or(scenario = 'AC') AS any_actuals
FROM {{member_rows}}, (VALUES (0), (1)) grains(is_month)
GROUP BY ALL
