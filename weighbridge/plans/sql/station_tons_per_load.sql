SELECT scenario, group_name, month_start, sum(quantity) FILTER (account = 'Metro Tonnage') AS tons,
       sum(quantity) FILTER (account = 'Metro Loads') AS loads, tons / nullif(loads, 0) AS tons_per_load
FROM (
    SELECT 'AC' AS scenario, account, group_name, month_start, quantity FROM {{posted_rows}} WHERE source_table = 'fees'
    UNION ALL
    SELECT 'FC', account, group_name, month_start, series_value
    FROM {{governing_rows}} JOIN code_map USING (source_code)
)
WHERE account IN ('Metro Tonnage', 'Metro Loads')
GROUP BY scenario, group_name, month_start
