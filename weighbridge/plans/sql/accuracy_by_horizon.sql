WITH actuals AS (
    SELECT account, series_id, month_start, sum(quantity) AS ac FROM {{posted_rows}} GROUP BY ALL
), editions AS (
    SELECT account, series_id, date_trunc('month', forecast_date)::DATE AS month_start, vintage_id,
           date_diff('month', start_date, forecast_date)::INT AS lead_months, sum(series_value) AS fc
    FROM forecasts JOIN vintages USING (vintage_id) JOIN code_map USING (source_code) GROUP BY ALL
)
SELECT account, lead_months, count(*) AS point_count, sum(abs(ac - fc)) / nullif(sum(abs(ac)), 0) AS wape,
       sum(ac - fc) / nullif(sum(abs(ac)), 0) AS bias
FROM actuals JOIN editions USING (account, series_id, month_start)
WHERE ac - fc IS NOT NULL AND lead_months >= 0
GROUP BY ALL
