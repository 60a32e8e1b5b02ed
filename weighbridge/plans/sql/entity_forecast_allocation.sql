WITH posted AS (SELECT * FROM {{posted_rows}} WHERE series_id IS NOT NULL),
bases AS (
    SELECT account, series_id, entity_key, round(sum(quantity), 4) AS base
    FROM posted WHERE fiscal_year = 2021 GROUP BY ALL HAVING base > 0
), shares AS (
    SELECT *, base / sum(base) OVER (PARTITION BY account, series_id) AS share FROM bases
), planned AS (
    SELECT account, series_id, month_start, sum(series_value) AS forecast
    FROM {{governing_rows}} JOIN code_map USING (source_code)
    WHERE month_start BETWEEN '2021-07-01' AND '2022-06-01' GROUP BY ALL
), parts AS (
    SELECT account, series_id, month_start, entity_key, share IS NULL AS unallocated, share,
           forecast * coalesce(share, 1) AS fc, NULL::DOUBLE AS ac
    FROM planned LEFT JOIN shares USING (account, series_id)
    UNION ALL
    SELECT p.account, p.series_id, month_start, p.entity_key, false, share, NULL, quantity
    FROM posted p LEFT JOIN shares s
      ON s.account = p.account AND s.series_id = p.series_id AND s.entity_key IS NOT DISTINCT FROM p.entity_key
    WHERE fiscal_year = 2022
)
SELECT account, series_id, month_start, entity_key, unallocated, max(share) AS share, sum(fc) AS fc, sum(ac) AS ac
FROM parts WHERE coalesce(fc, ac) IS NOT NULL GROUP BY ALL
