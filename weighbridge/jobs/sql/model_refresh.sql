WITH typed AS {{csv_rows}}
SELECT series_id, scenario, 'FY' || year(entry_date + INTERVAL 6 MONTH) AS fy, account, group_name, series,
       count(*) AS fact_rows, sum(amount) AS amount
FROM typed
WHERE series_id IN (SELECT series_id FROM typed GROUP BY 1 HAVING count(DISTINCT [account, group_name, series]) = 1)
GROUP BY ALL
