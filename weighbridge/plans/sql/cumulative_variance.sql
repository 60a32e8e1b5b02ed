SELECT account, group_name, series, month_start, fiscal_year, sum(ac) OVER so_far AS ac_ytd,
       sum(fc) OVER so_far AS fc_ytd, ac_ytd - fc_ytd AS var_ytd, sum(fc) OVER whole_year AS fc_year,
       ac_ytd / nullif(fc_year, 0) AS attainment
FROM {{path_months}}
WINDOW whole_year AS (PARTITION BY account, group_name, series, fiscal_year),
       so_far AS (PARTITION BY account, group_name, series, fiscal_year ORDER BY month_start)
QUALIFY month_start < '2021-11-01'
