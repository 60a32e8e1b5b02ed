WITH seen AS (SELECT * FROM {{model_months}} WHERE month_start BETWEEN '2020-07-01' AND '2021-06-01'),
pages AS (
    SELECT 'components' AS page, account, group_name, series, 0 AS period_no, sum(ac) AS ac, sum(fc) AS fc, sum(py) AS py
    FROM seen GROUP BY account, group_name, series
    UNION ALL
    SELECT 'overview', account, NULL, NULL, 0, sum(ac), sum(fc), sum(py) FROM seen GROUP BY account
    UNION ALL
    SELECT 'trend', account, NULL, NULL, month(month_start + INTERVAL 6 MONTH)::INT, sum(ac), sum(fc), NULL
    FROM seen GROUP BY account, month_start
    UNION ALL
    SELECT 'history', account, NULL, NULL, 2021, sum(ac), sum(fc), NULL FROM seen GROUP BY account
)
SELECT * FROM pages WHERE coalesce(ac, fc, py) IS NOT NULL
