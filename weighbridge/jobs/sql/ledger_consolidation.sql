WITH feeds AS (
    SELECT 'own' AS feed, * FROM {{built_ledger}}
    UNION ALL
    SELECT 'stored', scenario, entry_date, series_id, account, group_name, series, amount FROM ledger_entries
    UNION ALL
    SELECT 'csv', scenario, entry_date, series_id, account, group_name, series, amount FROM {{csv_rows}}
)
SELECT scenario, account, group_name, date_trunc('month', entry_date)::DATE AS month_start,
       sum(amount) FILTER (feed = 'own') AS own_amount, sum(amount) FILTER (feed = 'stored') AS stored_amount,
       sum(amount) FILTER (feed = 'csv') AS csv_amount, sum(amount) AS amount, count(DISTINCT feed)::INT AS feed_count
FROM feeds
WHERE scenario IS NOT NULL AND entry_date IS NOT NULL AND account IS NOT NULL
  AND (scenario <> 'AC' OR entry_date < '2021-11-01')
GROUP BY ALL
