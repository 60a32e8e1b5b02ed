WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, account, group_name, series, scenario, entry_date) AS copies,
           count(DISTINCT [account, group_name, series]) OVER (PARTITION BY series_id) AS paths,
           count(DISTINCT series_id) OVER (PARTITION BY account, group_name, series) AS ids
    FROM ledger_entries
), violations AS (
    SELECT 'null_id' AS violation, * FROM counted WHERE series_id IS NULL
    UNION ALL SELECT 'ambiguous_id', * FROM counted WHERE series_id IS NOT NULL AND paths > 1
    UNION ALL SELECT 'shared_path', * FROM counted WHERE series_id IS NOT NULL AND ids > 1
    UNION ALL SELECT 'repeated_fact', * FROM counted WHERE copies > 1
    UNION ALL SELECT 'off_grain', * FROM counted WHERE day(entry_date) <> 1
)
SELECT violation, series_id, account, group_name, series, count(*) AS affected_rows,
       violation IN ('null_id', 'ambiguous_id') AS blocking
FROM violations GROUP BY ALL
