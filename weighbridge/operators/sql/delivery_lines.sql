-- Deliveries with their month, fiscal year and folded names.
SELECT entry_date AS month_start, year(entry_date + INTERVAL 6 MONTH)::INT AS fiscal_year,
       lower(rtrim(entity, ' ')) AS entity_key, lower(rtrim(material, ' ')) AS material_key,
       quantity AS tons, received_at, entry_date BETWEEN '2015-07-01' AND '2021-10-31' AS is_closed
FROM {{source_rows}}
WHERE source_table = 'deliveries'
