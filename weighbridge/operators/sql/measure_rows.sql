-- Actual, forecast and prior-year rows under both year types. Prior-year rows stop at the calendar's end.
WITH stacked AS (
    SELECT account, group_name, series, entry_date, scenario, ac, fc, NULL::DOUBLE AS py FROM {{compared_rows}}
    UNION ALL
    SELECT account, group_name, series, (entry_date + INTERVAL 1 YEAR)::DATE, 'PY', NULL, NULL, amount
    FROM ledger_entries
    WHERE scenario = 'AC' AND year(entry_date) < (SELECT year(max(entry_date)) FROM ledger_entries)
)
SELECT stacked.*, year_type, year(entry_date + to_months(shift))::INT AS year_no,
       month(entry_date + to_months(shift))::INT AS month_no, open_year
FROM stacked, (VALUES ('CY', 0, 2021), ('FY', 6, 2022)) types(year_type, shift, open_year)
