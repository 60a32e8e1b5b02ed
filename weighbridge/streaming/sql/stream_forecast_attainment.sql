WITH actuals AS (
    SELECT account, series_id, entry_date AS month_start, sum(quantity) AS ac, max(received_at) AS last_received_at
    FROM {{classified_rows}}
    WHERE source_table = 'deliveries' AND entry_date BETWEEN '2015-07-01' AND '2021-11-01' GROUP BY ALL
), planned AS (
    SELECT account, series_id, month_start, sum(series_value) AS fc
    FROM {{governing_rows}} JOIN code_map USING (source_code) GROUP BY ALL
)
SELECT account, series_id, month_start, ac, fc, ac / nullif(fc, 0) AS attainment,
       CASE WHEN fc IS NULL THEN 'no_forecast' WHEN round(ac - fc, 4) > 0 THEN 'over' ELSE 'within' END AS status,
       last_received_at
FROM actuals LEFT JOIN planned USING (account, series_id, month_start)
