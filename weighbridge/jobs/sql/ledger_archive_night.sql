SELECT DATE '2021-11-03' AS snapshot_date, *, NULL::DOUBLE AS previous_amount
FROM (
    SELECT 'AC' AS scenario, entry_date, series_id, account, group_name, series, sum(quantity) AS amount
    FROM {{posted_rows}} WHERE received_at < '2021-11-03' GROUP BY ALL
    UNION ALL
    SELECT 'FC', forecast_date, series_id, account, group_name, series, sum(series_value)
    FROM {{governing_rows}} JOIN code_map USING (source_code) GROUP BY ALL
)
