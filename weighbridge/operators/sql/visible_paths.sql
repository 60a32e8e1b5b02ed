-- Every viewer with every path that passes their three label lists.
SELECT filter_id, account, group_name, series
FROM report_filters, (SELECT DISTINCT account, group_name, series FROM ledger_entries)
WHERE (coalesce(len(account_list), 0) = 0 OR list_contains(account_list, account))
  AND (coalesce(len(group_list), 0) = 0 OR list_contains(group_list, group_name))
  AND (coalesce(len(series_list), 0) = 0 OR list_contains(series_list, series)
       OR series IS NULL AND list_count(series_list) < len(series_list))
