SELECT year(entry_date + INTERVAL 6 MONTH)::INT AS fiscal_year, 'added' AS change, account, scenario,
       count(*) AS fact_rows, sum(amount) AS amount
FROM ledger_entries
WHERE series_id IN (
    SELECT series_id FROM ledger_entries GROUP BY 1 HAVING count(DISTINCT [account, group_name, series]) = 1
)
GROUP BY ALL
