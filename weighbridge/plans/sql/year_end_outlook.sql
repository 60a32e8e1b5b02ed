SELECT account, group_name, series, sum(ac) FILTER (entry_date < '2021-11-01') AS ac_closed,
       sum(fc) FILTER (entry_date < '2021-11-01') AS fc_closed,
       sum(fc) FILTER (entry_date >= '2021-11-01') AS fc_remaining, sum(fc) AS fc_year,
       sum(CASE WHEN entry_date < '2021-11-01' THEN ac ELSE fc END) AS outlook, outlook - fc_year AS var_fc,
       fc_year * ac_closed / nullif(fc_closed, 0) AS paced_outlook
FROM {{compared_rows}} WHERE fiscal_year = 2022 GROUP BY account, group_name, series
