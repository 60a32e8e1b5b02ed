WITH years AS (
    SELECT account, group_name, [series] AS label, fiscal_year, sum(ac) AS ac
    FROM {{compared_rows}} WHERE ac IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT account, group_name, fiscal_year, ac AS now, earlier
    FROM years FULL JOIN (SELECT account, group_name, label, fiscal_year + 1 AS fiscal_year, ac AS earlier FROM years)
    USING (account, group_name, label, fiscal_year)
)
SELECT account, group_name, fiscal_year, coalesce(sum(earlier), 0) AS py,
       coalesce(sum(now) FILTER (earlier IS NULL), 0) AS new_amount,
       coalesce(sum(now - earlier) FILTER (now > earlier), 0) AS growth_amount,
       coalesce(sum(now - earlier) FILTER (now < earlier), 0) AS decline_amount,
       coalesce(sum(-earlier) FILTER (now IS NULL), 0) AS lost_amount, coalesce(sum(now), 0) AS ac,
       count(*) FILTER (earlier IS NULL) AS new_series, count(*) FILTER (now IS NULL) AS lost_series
FROM pairs WHERE fiscal_year <= 2021 GROUP BY ALL
