SELECT file_id, line_no, len(cells)::INT AS field_count, cells[2] IS NOT NULL AND entry_date IS NULL AS bad_date,
       cells[7] IS NOT NULL AND amount IS NULL AS bad_amount, line_text
FROM {{csv_rows}}
WHERE field_count <> 7 OR bad_date OR bad_amount
