SELECT file_id, scenario, entry_date, series_id, account, group_name, series, amount FROM {{csv_rows}}
