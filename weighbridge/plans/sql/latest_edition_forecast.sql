WITH latest AS (
    SELECT source_code, date_trunc('month', forecast_date)::DATE AS month_start, series_value
    FROM forecasts JOIN vintages USING (vintage_id)
    WHERE series_value IS NOT NULL AND start_date <= month_start
    QUALIFY rank() OVER (PARTITION BY source_code, month_start ORDER BY start_date DESC, vintage_id DESC) = 1
), stacked AS (
    SELECT *, true AS is_latest FROM latest
    UNION ALL SELECT source_code, month_start, series_value, false FROM {{governing_rows}}
)
SELECT series_id, month_start, sum(series_value) FILTER (is_latest) AS latest_fc,
       sum(series_value) FILTER (NOT is_latest) AS governing_fc, latest_fc - governing_fc AS drift
FROM stacked JOIN code_map USING (source_code)
GROUP BY series_id, month_start HAVING count(series_value) > 0
