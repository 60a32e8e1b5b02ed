SELECT source_table, row_id, received_at, concat_ws(',',
           CASE WHEN entry_date IS NULL THEN 'no_date' END,
           CASE WHEN entry_date > received_at::DATE THEN 'future_date' END,
           CASE WHEN day(entry_date) <> 1 THEN 'mid_month' END,
           CASE WHEN coalesce(trim(entity, ' '), '') = '' THEN 'no_entity' END,
           CASE WHEN source_table = 'deliveries' AND coalesce(trim(material, ' '), '') = ''
                  OR source_table = 'fees' AND coalesce(trim(rate_type, ' '), '') = ''
                  OR source_table = 'fees' AND coalesce(trim(revenue_type, ' '), '') = '' THEN 'no_category' END,
           CASE WHEN quantity IS NULL THEN 'no_quantity' END,
           CASE WHEN quantity < 0 THEN 'negative' END) AS reasons
FROM {{source_rows}}
WHERE reasons <> ''
