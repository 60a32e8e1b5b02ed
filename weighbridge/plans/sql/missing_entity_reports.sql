WITH reported AS (
    SELECT entity_key, month_start, sum(tons) AS tons FROM {{delivery_lines}} WHERE entity_key IS NOT NULL GROUP BY ALL
), due AS (
    SELECT entity_key, (month_start + to_months(ahead))::DATE AS month_start, sum(tons) / 3 AS expected_tons
    FROM reported, (VALUES (1), (2), (3)) steps(ahead) GROUP BY ALL HAVING count(*) = 3
)
SELECT *, (SELECT min(r.month_start) FROM reported r
           WHERE r.entity_key = due.entity_key AND r.month_start BETWEEN due.month_start AND '2021-11-01')
    AS resumed_month
FROM due ANTI JOIN reported USING (entity_key, month_start)
WHERE month_start BETWEEN '2015-07-01' AND '2021-10-01'
