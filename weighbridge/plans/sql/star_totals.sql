WITH facts AS (
    SELECT *, series_id IS NULL OR count(DISTINCT [account, group_name, series]) OVER (PARTITION BY series_id) > 1
        AS is_blank
    FROM ledger_entries
)
SELECT CASE WHEN NOT is_blank THEN account END AS account, CASE WHEN NOT is_blank THEN group_name END AS group_name,
       'CY' || year(entry_date) AS cy, 'FY' || year(entry_date + INTERVAL 6 MONTH) AS fy, scenario, is_blank,
       count(*) AS fact_rows, count(DISTINCT series_id) AS series_count, sum(amount) AS total
FROM facts GROUP BY ALL
