SELECT year_type, year_no, year_type || year_no AS year_label, depth, account, group_name, series,
       sum(ac) AS ac_completed, sum(fc) AS fc_completed
FROM {{member_rows}}
WHERE year_no < open_year
GROUP BY ALL
HAVING count(ac) + count(fc) > 0
