-- The ledger's actual and forecast rows, each amount in the column of its scenario.
SELECT *, date_trunc('month', entry_date)::DATE AS month_start, year(entry_date + INTERVAL 6 MONTH)::INT AS fiscal_year,
       CASE WHEN scenario = 'AC' THEN amount END AS ac, CASE WHEN scenario = 'FC' THEN amount END AS fc
FROM ledger_entries
WHERE scenario IN ('AC', 'FC')
