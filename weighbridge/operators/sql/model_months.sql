-- The months of the ids that have exactly one path, and their actuals once more as the prior year of the next.
WITH fact AS (
    SELECT * FROM ledger_entries
    WHERE series_id IN (
        SELECT series_id FROM ledger_entries GROUP BY 1 HAVING count(DISTINCT [account, group_name, series]) = 1)
), months AS (
    SELECT account, group_name, series, date_trunc('month', entry_date)::DATE AS month_start,
           sum(amount) FILTER (scenario = 'AC') AS ac, sum(amount) FILTER (scenario = 'FC') AS fc
    FROM fact GROUP BY ALL
)
SELECT *, NULL::DOUBLE AS py FROM months
UNION ALL
SELECT account, group_name, series, (month_start + INTERVAL 1 YEAR)::DATE, NULL, NULL, ac
FROM months WHERE year(month_start) < (SELECT year(max(entry_date)) FROM fact)
