SELECT model_name, count(refreshed_utc) AS finished_runs, count(*) - count(refreshed_utc) AS unfinished_runs,
       timezone('America/Los_Angeles', timezone('UTC', max(refreshed_utc))) AS last_refreshed_at,
       concat('Last refresh: ', strftime(last_refreshed_at, '%-m/%-d/%Y %-I:%M:%S %p')) AS caption,
       (DATE '2021-11-03' - last_refreshed_at::DATE)::INT AS age_days
FROM refresh_runs GROUP BY model_name
