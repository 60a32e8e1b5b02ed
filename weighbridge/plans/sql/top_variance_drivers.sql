WITH gaps AS (
    SELECT account, group_name, series, fiscal_year, round(sum(ac) - sum(fc), 4) AS var_fc, sum(ac) AS ac, sum(fc) AS fc
    FROM {{compared_rows}} WHERE fiscal_year < 2022 GROUP BY ALL
)
SELECT account, fiscal_year, CASE WHEN var_fc > 0 THEN 'over' ELSE 'under' END AS direction,
       row_number() OVER (PARTITION BY account, fiscal_year, direction
                          ORDER BY abs(var_fc) DESC, group_name, series NULLS FIRST)::INT AS driver_rank,
       group_name, series, ac, fc, var_fc,
       var_fc / sum(var_fc) OVER (PARTITION BY account, fiscal_year, direction) AS share
FROM gaps WHERE var_fc <> 0
QUALIFY driver_rank <= 10
