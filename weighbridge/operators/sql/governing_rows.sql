-- The forecast rows dated within their own edition's window.
SELECT f.*, date_trunc('month', forecast_date)::DATE AS month_start
FROM forecasts f JOIN {{windows}} w USING (vintage_id)
WHERE forecast_date BETWEEN window_start AND window_end
