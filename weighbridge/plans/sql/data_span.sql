WITH spans AS (
    SELECT depth, CASE WHEN depth >= 1 THEN account END AS account,
           CASE WHEN depth >= 2 THEN group_name END AS group_name, CASE WHEN depth = 3 THEN series END AS series,
           min(entry_date) FILTER (scenario = 'AC') AS first_actual,
           max(entry_date) FILTER (scenario = 'AC') AS last_actual
    FROM ledger_entries, (VALUES (0), (1), (2), (3)) depths(depth)
    GROUP BY ALL
)
SELECT *, concat('Actuals: ', strftime(first_actual, '%b %Y'), ' - ', strftime(last_actual, '%b %Y')) AS caption
FROM spans
