WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY source_code, month_start ORDER BY start_date DESC, vintage_id DESC) AS age
    FROM {{governing_rows}} JOIN vintages USING (vintage_id) WHERE series_value IS NOT NULL
)
SELECT account, year(forecast_date + INTERVAL 6 MONTH)::INT AS fiscal_year, sum(series_value) AS ledger_fc,
       sum(series_value) FILTER (age = 1) AS latest_fc, sum(series_value) FILTER (age > 1) AS surplus_fc
FROM ranked JOIN code_map USING (source_code)
GROUP BY ALL
