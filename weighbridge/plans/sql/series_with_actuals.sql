WITH years AS (
    SELECT account, group_name, series, year(entry_date + INTERVAL 6 MONTH)::INT AS fiscal_year,
           bool_or(scenario = 'AC') AS shown, sum(amount) FILTER (scenario = 'FC') AS fc
    FROM ledger_entries GROUP BY ALL
)
SELECT account, group_name, fiscal_year, count(*) FILTER (shown) AS shown_series,
       count(*) FILTER (NOT shown) AS hidden_series, sum(fc) FILTER (shown) AS shown_fc,
       sum(fc) FILTER (NOT shown) AS hidden_fc
FROM years GROUP BY ALL
