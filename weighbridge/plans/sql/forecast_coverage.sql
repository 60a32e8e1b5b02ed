WITH months AS (
    SELECT unnest(generate_series(DATE '2015-07-01', DATE '2022-06-01', INTERVAL 1 MONTH))::DATE AS month_start
), supply AS (
    SELECT series_id, source_code, month_start, count(DISTINCT vintage_id) FILTER (series_value IS NOT NULL) AS editions
    FROM code_map CROSS JOIN months LEFT JOIN {{governing_rows}} USING (source_code, month_start)
    GROUP BY ALL
)
SELECT series_id, month_start, count(*) AS codes_needed, count(*) FILTER (editions = 0) AS codes_missing,
       count(*) FILTER (editions > 1) AS codes_doubled,
       CASE WHEN max(editions) = 0 THEN 'missing' WHEN max(editions) > 1 THEN 'doubled'
            WHEN min(editions) = 0 THEN 'partial' ELSE 'ok' END AS status
FROM supply GROUP BY series_id, month_start
