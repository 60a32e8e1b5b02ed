WITH months AS {{path_months}}
SELECT m.account, m.fiscal_year, count(*) AS point_count, avg(abs(m.ac - m.fc)) AS mae,
       sqrt(avg((m.ac - m.fc) ** 2)) AS rmse, sum(abs(m.ac - m.fc)) / nullif(sum(abs(m.ac)), 0) AS wape,
       sum(m.ac - m.fc) / nullif(sum(abs(m.ac)), 0) AS bias,
       sum(abs(m.ac - m.fc)) FILTER (p.ac IS NOT NULL) / nullif(sum(abs(m.ac - p.ac)), 0) AS relative_mae
FROM months m LEFT JOIN months p
  ON p.account = m.account AND p.group_name = m.group_name AND p.series IS NOT DISTINCT FROM m.series
 AND p.month_start + INTERVAL 1 YEAR = m.month_start
WHERE m.ac IS NOT NULL AND m.fc IS NOT NULL
GROUP BY ALL
