SELECT series_id, account, group_name, series, entity_key,
       CASE WHEN series_id IS NULL THEN 'no_id'
            WHEN series_id IN (SELECT series_id FROM code_map) THEN 'label_mismatch' ELSE 'unknown_id' END AS reason,
       count(*) AS source_rows, sum(quantity) AS quantity, min(entry_date) AS first_date, max(entry_date) AS last_date
FROM {{posted_rows}} ANTI JOIN code_map USING (series_id, account, group_name, series)
GROUP BY series_id, account, group_name, series, entity_key
