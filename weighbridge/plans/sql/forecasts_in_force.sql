SELECT source_code, forecast_date, sum(series_value) AS amount, count(DISTINCT vintage_id) AS vintage_count,
       (SELECT count(*) FROM code_map m WHERE m.source_code = f.source_code) AS leaf_count
FROM {{governing_rows}} f
GROUP BY source_code, forecast_date
