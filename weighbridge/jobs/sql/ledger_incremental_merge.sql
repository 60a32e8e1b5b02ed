SELECT entry_date, series_id, account, group_name, series, sum(quantity) AS amount, count(*) AS source_rows,
       CASE count(*) FILTER (received_at < '2021-10-03' AND entry_date < '2021-10-01')
            WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'updated' END AS change_type
FROM {{posted_rows}}
WHERE received_at < '2021-11-03'
GROUP BY entry_date, series_id, account, group_name, series
