SELECT fiscal_year, entity_key, sum(count(*)) OVER (PARTITION BY fiscal_year)::BIGINT AS year_lines,
       count(*) AS line_estimate
FROM {{delivery_lines}} WHERE is_closed AND entity_key IS NOT NULL
GROUP BY fiscal_year, entity_key
QUALIFY line_estimate * 100 >= year_lines
