WITH nights (snapshot_date, previous_date) AS (
    VALUES (DATE '2021-10-31', NULL), (DATE '2021-11-02', DATE '2021-10-31'), (DATE '2021-11-03', DATE '2021-11-02')
),
snapshots AS (
    SELECT nights.*, 'AC' AS scenario, entry_date, series_id, account, group_name, series, sum(quantity) AS amount
    FROM nights JOIN {{posted_rows}} ON received_at < snapshot_date AND entry_date < date_trunc('month', snapshot_date)
    GROUP BY ALL
    UNION ALL
    SELECT nights.*, 'FC', forecast_date, series_id, account, group_name, series, sum(series_value)
    FROM nights, {{governing_rows}} JOIN code_map USING (source_code)
    GROUP BY ALL
)
SELECT tonight.* EXCLUDE (previous_date), earlier.amount AS previous_amount
FROM snapshots tonight LEFT JOIN snapshots earlier
    ON earlier.snapshot_date = tonight.previous_date
    AND earlier.scenario = tonight.scenario AND earlier.entry_date = tonight.entry_date
    AND earlier.series_id IS NOT DISTINCT FROM tonight.series_id AND earlier.account = tonight.account
    AND earlier.group_name IS NOT DISTINCT FROM tonight.group_name AND earlier.series IS NOT DISTINCT FROM tonight.series
