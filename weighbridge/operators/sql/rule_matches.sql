-- Every source row, numbered, with every rule that matches it.
SELECT s.*, r.rule_id, r.account, r.decides,
       CASE WHEN r.outcome = '=revenue_type' THEN rtrim(s.revenue_type, ' ') ELSE r.outcome END AS outcome
FROM (
    SELECT *, row_number() OVER () AS row_no,
           max(received_at) OVER (PARTITION BY source_table, row_id) > received_at
           OR row_number() OVER (PARTITION BY source_table, row_id, entry_date, quantity, received_at, material,
                                              entity, origin, revenue_type, rate_type) > 1 AS is_surplus
    FROM {{source_rows}}
) s
JOIN series_rules r USING (source_table)
WHERE (r.material IS NULL OR lower(rtrim(s.material, ' ')) = lower(rtrim(r.material, ' '))
       OR r.material[1] = '%' AND ends_with(lower(rtrim(s.material, ' ')), lower(rtrim(r.material[2:], ' '))))
  AND (r.entity IS NULL OR lower(rtrim(s.entity, ' ')) = lower(rtrim(r.entity, ' '))
       OR r.entity[1] = '%' AND ends_with(lower(rtrim(s.entity, ' ')), lower(rtrim(r.entity[2:], ' '))))
  AND (r.origin IS NULL OR lower(rtrim(s.origin, ' ')) = lower(rtrim(r.origin, ' '))
       OR r.origin[1] = '%' AND ends_with(lower(rtrim(s.origin, ' ')), lower(rtrim(r.origin[2:], ' '))))
  AND (r.revenue_type IS NULL OR lower(rtrim(s.revenue_type, ' ')) = lower(rtrim(r.revenue_type, ' '))
       OR r.revenue_type[1] = '%'
          AND ends_with(lower(rtrim(s.revenue_type, ' ')), lower(rtrim(r.revenue_type[2:], ' '))))
  AND (r.rate_type IS NULL OR lower(rtrim(s.rate_type, ' ')) = lower(rtrim(r.rate_type, ' '))
       OR r.rate_type[1] = '%' AND ends_with(lower(rtrim(s.rate_type, ' ')), lower(rtrim(r.rate_type[2:], ' '))))
