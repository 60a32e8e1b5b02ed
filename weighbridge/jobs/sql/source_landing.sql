SELECT source_table, year(entry_date + INTERVAL 6 MONTH)::INT AS fiscal_year, count(*) AS row_count,
       sum(quantity) AS quantity
FROM (
    SELECT source_table, entry_date, quantity FROM {{source_rows}}
    UNION ALL SELECT 'forecasts', forecast_date, series_value FROM forecasts
    UNION ALL SELECT 'vintages', start_date, NULL FROM vintages
)
GROUP BY ALL
