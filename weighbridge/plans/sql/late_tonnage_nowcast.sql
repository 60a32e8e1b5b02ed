WITH lines AS (
    SELECT *, received_at::DATE - (month_start + INTERVAL 1 MONTH)::DATE AS delay
    FROM {{delivery_lines}} WHERE is_closed AND tons IS NOT NULL AND received_at < '2021-11-03'
), recent AS (
    SELECT material_key, month_start, (DATE '2021-11-03' - (month_start + INTERVAL 1 MONTH)::DATE)::INT AS age_days,
           sum(tons) AS reported_tons
    FROM lines WHERE month_start >= '2020-11-01' GROUP BY ALL
), history AS (
    SELECT r.*, sum(h.tons) FILTER (delay < age_days) AS arrived, sum(h.tons) AS final
    FROM recent r
    LEFT JOIN lines h ON h.material_key IS NOT DISTINCT FROM r.material_key AND h.month_start < '2020-11-01'
    GROUP BY ALL
)
SELECT * EXCLUDE (arrived, final), CASE WHEN arrived > 0 AND final > 0 THEN arrived / final END AS completeness,
       reported_tons / completeness AS nowcast_tons
FROM history
