-- The classified rows of the closed months.
SELECT *, date_trunc('month', entry_date)::DATE AS month_start,
       year(entry_date + INTERVAL 6 MONTH)::INT AS fiscal_year, lower(rtrim(entity, ' ')) AS entity_key
FROM {{classified_rows}}
WHERE entry_date BETWEEN '2015-07-01' AND '2021-10-31'
