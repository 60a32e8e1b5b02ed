SELECT forecast_date AS entry_date, series_id, account, group_name, series, vintage_id, source_code,
       count(*) AS source_rows, sum(series_value) AS amount
FROM {{governing_rows}} JOIN code_map USING (source_code)
GROUP BY ALL
