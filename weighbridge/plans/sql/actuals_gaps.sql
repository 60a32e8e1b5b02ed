WITH months AS {{id_months}}, due AS (
    SELECT series_id,
           unnest(generate_series(min(month_start), DATE '2021-10-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM months WHERE ac IS NOT NULL GROUP BY series_id
), silent AS (
    SELECT series_id, month_start, fc,
           month_start - to_months(row_number() OVER (PARTITION BY series_id ORDER BY month_start)::INT) AS run
    FROM due LEFT JOIN months USING (series_id, month_start) WHERE ac IS NULL
)
SELECT series_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS month_count,
       last_month = '2021-10-01' AS still_open, sum(fc) AS fc
FROM silent GROUP BY series_id, run
