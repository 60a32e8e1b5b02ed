SELECT entry_date, series_id, account, group_name, series, sum(quantity) AS amount,
       account = 'Metro Tonnage' AND fiscal_year = 2021 AS rebuilt
FROM {{posted_rows}}
WHERE entry_date < '2021-07-01' AND (received_at < '2021-07-01' OR rebuilt)
GROUP BY ALL
