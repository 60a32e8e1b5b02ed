SELECT source_table, row_id, entry_date, series_id, account, group_name, series, id_rule, quantity,
       coalesce(entry_date BETWEEN '2015-07-01' AND '2021-10-31', false) AS in_ledger
FROM {{classified_rows}}
