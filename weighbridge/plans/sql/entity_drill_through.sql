WITH years AS (
    SELECT account, series_id, entity_key, fiscal_year, sum(quantity) AS ac FROM {{posted_rows}} GROUP BY ALL
)
SELECT y.*, p.ac AS py, y.ac - p.ac AS var_py,
       y.ac / nullif(sum(y.ac) OVER (PARTITION BY y.account, y.series_id, y.fiscal_year), 0) AS leaf_share
FROM years y LEFT JOIN years p
  ON p.account = y.account AND p.series_id IS NOT DISTINCT FROM y.series_id
 AND p.entity_key IS NOT DISTINCT FROM y.entity_key AND p.fiscal_year = y.fiscal_year - 1
