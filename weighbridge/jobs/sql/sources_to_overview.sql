WITH ledger AS {{built_ledger}}, stacked AS (
    SELECT account, entry_date, scenario, amount FROM ledger
    UNION ALL
    SELECT account, entry_date + INTERVAL 1 YEAR, 'PY', amount FROM ledger
    WHERE scenario = 'AC' AND year(entry_date) < (SELECT year(max(entry_date)) FROM ledger)
), years AS (
    SELECT account, year(entry_date + INTERVAL 6 MONTH)::INT AS fiscal_year, sum(amount) FILTER (scenario = 'AC') AS ac,
           sum(amount) FILTER (scenario = 'FC') AS fc, sum(amount) FILTER (scenario = 'PY') AS py
    FROM stacked GROUP BY ALL
)
SELECT *, ac - fc AS var_fc, (ac - fc) / nullif(fc, 0) AS ratio_fc,
       ac - py AS var_py, (ac - py) / nullif(py, 0) AS ratio_py
FROM years
