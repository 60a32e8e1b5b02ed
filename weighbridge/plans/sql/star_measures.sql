-- The list is the business order of the accounts.
WITH facts AS (
    SELECT scenario, entry_date, amount,
           CASE WHEN count(DISTINCT [account, group_name, series]) OVER (PARTITION BY series_id) = 1
                 AND series_id IS NOT NULL THEN account END AS account
    FROM ledger_entries
), stacked AS (
    FROM facts
    UNION ALL
    SELECT NULL, entry_date + INTERVAL 1 YEAR, amount, account FROM facts
    WHERE scenario = 'AC' AND year(entry_date) < (SELECT year(max(entry_date)) FROM facts)
)
SELECT CASE WHEN account IS NOT NULL
            THEN coalesce(list_position(['Waste Generation', 'Fee and Tax', 'Metro Tonnage', 'Metro Loads',
                                         'Wet Allocation', 'Com Enhancement'], account), 99)::BIGINT END
           AS account_sort,
       account, year(entry_date + INTERVAL 6 MONTH) AS fy_sort, 'FY' || fy_sort AS fy,
       month(entry_date + INTERVAL 6 MONTH) AS month_fy_sort, strftime(entry_date, '%b') AS month_fy,
       sum(amount) FILTER (scenario IS NOT NULL) AS total, sum(amount) FILTER (scenario = 'AC') AS ac,
       sum(amount) FILTER (scenario = 'FC') AS fc, sum(amount) FILTER (scenario IS NULL) AS py,
       sum(amount) FILTER (scenario = 'AC' AND entry_date < '2021-07-01') AS ac_completed,
       sum(amount) FILTER (scenario = 'FC' AND entry_date < '2021-07-01') AS fc_completed,
       (count(*) FILTER (scenario = 'AC') > 0)::INT AS any_actuals
FROM stacked
GROUP BY account, fy_sort, month_fy_sort, month_fy
