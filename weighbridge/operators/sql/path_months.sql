-- Actual and forecast per path and month.
SELECT account, group_name, series, month_start, fiscal_year, sum(ac) AS ac, sum(fc) AS fc
FROM {{compared_rows}} GROUP BY ALL
