WITH months AS {{id_months}}, pairs AS (
    SELECT series_id, m.month_start, e.ac, e.fc, date_diff('month', e.month_start, m.month_start) AS age
    FROM months m JOIN months e USING (series_id)
    WHERE m.any_actuals AND age BETWEEN 0 AND 23
)
SELECT series_id, month_start, sum(ac) FILTER (age < 12) AS ac_12m, sum(fc) FILTER (age < 12) AS fc_12m,
       sum(ac) FILTER (age >= 12) AS py_12m, count(ac) FILTER (age < 12)::INT AS ac_months,
       count(ac) FILTER (age >= 12)::INT AS py_months,
       CASE WHEN count(ac) = 24 THEN (ac_12m - py_12m) / nullif(py_12m, 0) END AS growth
FROM pairs GROUP BY series_id, month_start
