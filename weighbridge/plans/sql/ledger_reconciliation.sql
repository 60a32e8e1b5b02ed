WITH kept AS (
    SELECT source_table, row_no, quantity, count(*) AS postings FROM {{posted_rows}} GROUP BY ALL
), dated AS (
    SELECT source_table, quantity,
           CASE WHEN entry_date IS NULL THEN 'undated' WHEN entry_date < '2015-07-01' THEN 'before_floor'
                WHEN entry_date >= '2021-11-01' THEN 'not_closed' ELSE 'no_account' END AS fate
    FROM {{source_rows}}
), fates AS (
    SELECT source_table, quantity, 'posted' AS fate, postings FROM kept
    UNION ALL
    SELECT *, 0 FROM (FROM dated EXCEPT ALL SELECT source_table, quantity, 'no_account' FROM kept)
    UNION ALL
    SELECT 'forecasts', series_value,
           CASE WHEN v.vintage_id IS NULL THEN 'unknown_vintage' WHEN w.vintage_id IS NULL THEN 'no_window'
                WHEN forecast_date IS NULL THEN 'undated'
                WHEN forecast_date NOT BETWEEN window_start AND window_end THEN 'outside_window'
                WHEN leaves IS NULL THEN 'unmapped' ELSE 'posted' END,
           leaves
    FROM forecasts f
    LEFT JOIN vintages v ON f.vintage_id = v.vintage_id
    LEFT JOIN {{windows}} w ON f.vintage_id = w.vintage_id
    LEFT JOIN (SELECT source_code, count(*) AS leaves FROM code_map GROUP BY 1) USING (source_code)
)
SELECT source_table, fate, count(*) AS source_rows, sum(quantity) AS quantity,
       sum(quantity * postings) FILTER (fate = 'posted') AS ledger_amount
FROM fates GROUP BY ALL
