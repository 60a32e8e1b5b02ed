SELECT year_type, depth, account, group_name, slot AS month_no,
       (CASE year_type WHEN 'CY' THEN DATE '2021-01-01' ELSE DATE '2021-07-01' END + to_months(slot - 1))::DATE
           AS month_start,
       strftime(month_start, '%b') AS month_label,
       sum(r.ac) FILTER (r.month_no = slot) AS ac, sum(r.fc) FILTER (r.month_no = slot) AS fc,
       sum(r.ac) FILTER (r.month_no = slot) - sum(r.fc) FILTER (r.month_no = slot) AS var_fc
FROM {{member_rows}} r, (SELECT unnest(range(1, 13))::INT AS slot)
WHERE depth < 3 AND year_no = open_year AND scenario <> 'PY'
GROUP BY year_type, depth, account, group_name, slot
