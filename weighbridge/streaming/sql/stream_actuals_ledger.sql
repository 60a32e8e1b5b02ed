SELECT entry_date, series_id, account, group_name, series, sum(quantity) AS amount, count(*) AS source_rows
FROM {{posted_rows}} GROUP BY ALL
