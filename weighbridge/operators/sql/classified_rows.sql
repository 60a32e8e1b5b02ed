-- Every source row once per account that keeps it, with the id and labels that the rules give it.
SELECT row_no, source_table, row_id, entry_date, quantity, received_at, entity, is_surplus, account,
       first(outcome ORDER BY rule_id) FILTER (decides = 'series_id') AS series_id,
       first(outcome ORDER BY rule_id) FILTER (decides = 'group_name') AS group_name,
       first(outcome ORDER BY rule_id) FILTER (decides = 'series') AS series,
       min(rule_id) FILTER (decides = 'series_id') AS id_rule
FROM {{rule_matches}}
GROUP BY ALL
HAVING bool_or(decides = 'keep')
