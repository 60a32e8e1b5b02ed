WITH stacked AS (
    SELECT account, group_name, month_start, quantity AS ac, NULL::DOUBLE AS fc
    FROM {{posted_rows}} WHERE source_table = 'deliveries'
    UNION ALL
    SELECT account, group_name, month_start, NULL, series_value
    FROM {{governing_rows}} JOIN code_map USING (source_code)
)
SELECT DISTINCT month_start, CASE WHEN month_start < '2021-11-01' THEN sum(ac) OVER so_far END AS ac_ytd,
       sum(fc) OVER so_far AS fc_ytd,
       sum(ac) FILTER (group_name = 'Metro') OVER so_far / nullif(ac_ytd, 0) AS ac_metro_share,
       sum(fc) FILTER (group_name = 'Metro') OVER so_far / nullif(fc_ytd, 0) AS fc_metro_share
FROM stacked WHERE account = 'Wet Allocation'
WINDOW so_far AS (PARTITION BY year(month_start) ORDER BY month_start)
