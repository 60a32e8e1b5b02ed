SELECT source_table, year(entry_date + INTERVAL 6 MONTH)::INT AS fiscal_year, 'added' AS change,
       0::BIGINT AS previous_row_count, count(*) AS row_count, sum(quantity) AS quantity
FROM (
    SELECT source_table, entry_date, quantity FROM {{source_rows}} WHERE received_at < '2021-11-03'
    UNION ALL SELECT 'forecasts', forecast_date, series_value FROM forecasts
)
GROUP BY ALL
