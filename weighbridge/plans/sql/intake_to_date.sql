SELECT entity_key,
       sum(tons) FILTER (received_at::DATE BETWEEN '2021-01-01' AND '2021-11-03') AS ytd,
       sum(tons) FILTER (received_at::DATE BETWEEN '2020-01-01' AND '2020-11-02') AS pytd,
       sum(tons) FILTER (received_at::DATE BETWEEN '2021-07-01' AND '2021-11-03') AS fytd,
       sum(tons) FILTER (received_at::DATE BETWEEN '2020-07-01' AND '2020-11-03') AS pfytd,
       (ytd - pytd) / nullif(pytd, 0) AS ytd_growth, (fytd - pfytd) / nullif(pfytd, 0) AS fytd_growth
FROM {{delivery_lines}} GROUP BY entity_key
