WITH entities AS (
    SELECT fiscal_year, entity_key, coalesce(sum(tons) FILTER (material_key = 'wet msw'), 0) AS wet_tons,
           coalesce(sum(tons) FILTER (material_key IN ('dry msw', 'dry residual')), 0) AS dry_tons,
           round(wet_tons + dry_tons, 4) AS total_tons
    FROM {{delivery_lines}} WHERE is_closed AND entity_key IS NOT NULL GROUP BY fiscal_year, entity_key
)
SELECT *, row_number() OVER ranks AS entity_rank,
       sum(total_tons) OVER ranks / sum(total_tons) OVER (PARTITION BY fiscal_year) AS cumulative_share
FROM entities WHERE total_tons > 0
WINDOW ranks AS (PARTITION BY fiscal_year ORDER BY total_tons DESC, entity_key)
