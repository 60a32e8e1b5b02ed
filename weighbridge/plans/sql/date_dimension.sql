SELECT calendar_date, year(calendar_date) AS cy_sort, 'CY' || cy_sort AS cy, cy_sort - 2021 AS cy_offset,
       cy_offset < 0 AS cy_completed, cy_sort + (month(calendar_date) >= 7)::INT AS fy_sort, 'FY' || fy_sort AS fy,
       fy_sort - 2022 AS fy_offset, fy_offset < 0 AS fy_completed, calendar_date < '2022-07-01' AS fy_completed_compat,
       month(calendar_date) AS month_cy_sort, strftime(calendar_date, '%b') AS month_cy,
       (month_cy_sort + 5) % 12 + 1 AS month_fy_sort, month_cy AS month_fy,
       coalesce(calendar_date <= (SELECT max(entry_date) FROM ledger_entries WHERE scenario = 'AC'), false)
           AS has_actuals
FROM {{ledger_days}}
