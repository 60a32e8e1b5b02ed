SELECT vintage_id, vintage_name, window_start, window_end, year(window_end)::INT AS fiscal_year,
       count(*) OVER (PARTITION BY window_end) - 1 AS rival_count,
       (SELECT count(*) FROM forecasts f
        WHERE f.vintage_id = w.vintage_id AND forecast_date BETWEEN window_start AND window_end) AS rows_inside,
       (SELECT count(*) FROM forecasts f WHERE f.vintage_id = w.vintage_id
        AND (forecast_date BETWEEN window_start AND window_end) IS NOT TRUE) AS rows_outside
FROM {{windows}} w
