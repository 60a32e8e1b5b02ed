SELECT file_id, count(*) AS row_count, count(*) - count(entry_date) AS undated_rows,
       count(*) - count(amount) AS unvalued_rows, min(entry_date) AS first_date, max(entry_date) AS last_date,
       sum(amount) FILTER (scenario = 'AC') AS ac, sum(amount) FILTER (scenario = 'FC') AS fc
FROM {{csv_rows}} GROUP BY file_id
