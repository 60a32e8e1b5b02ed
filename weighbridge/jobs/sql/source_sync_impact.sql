SELECT entry_date, series_id, account, group_name, series,
       count(*) AS rows_added, 0::BIGINT AS rows_removed, sum(quantity) AS amount_change
FROM {{posted_rows}}
WHERE received_at < '2021-11-03'
GROUP BY ALL
