WITH switches AS (
    SELECT *, make_date(year(refreshed_utc), 3, 14) AS march, make_date(year(refreshed_utc), 10, 14) AS october
    FROM refresh_runs
)
SELECT run_id, timezone('America/Los_Angeles', timezone('UTC', refreshed_utc)) AS refreshed_at,
       refreshed_at::DATE AS refresh_date, strftime(refreshed_at, '%H:%M:%S') AS refresh_time,
       refreshed_utc - to_hours(CASE WHEN refreshed_utc BETWEEN march - dayofweek(march)::INT + INTERVAL 1 HOUR
                                                            AND october - dayofweek(october)::INT + INTERVAL 1 HOUR
                                     THEN 7 ELSE 8 END) AS refreshed_at_compat,
       refreshed_at <> refreshed_at_compat AS differs
FROM switches
