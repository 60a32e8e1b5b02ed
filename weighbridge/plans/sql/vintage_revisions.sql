WITH amounts AS (
    SELECT source_code, date_trunc('month', forecast_date)::DATE AS month_start, vintage_id, start_date,
           sum(series_value) AS amount
    FROM forecasts JOIN vintages USING (vintage_id)
    WHERE source_code IS NOT NULL AND forecast_date IS NOT NULL AND series_value IS NOT NULL AND start_date IS NOT NULL
    GROUP BY ALL
)
SELECT source_code, month_start, vintage_id, (row_number() OVER editions)::INT AS edition_no, amount,
       lag(vintage_id) OVER editions AS previous_vintage_id, amount - lag(amount) OVER editions AS revision,
       revision / nullif(lag(amount) OVER editions, 0) AS revision_ratio
FROM amounts
WINDOW editions AS (PARTITION BY source_code, month_start ORDER BY start_date, vintage_id)
