WITH years AS (
    SELECT account, group_name, series, fiscal_year, coalesce(sum(ac), 0) AS ac, coalesce(sum(fc), 0) AS fc
    FROM {{compared_rows}} WHERE fiscal_year < 2022 GROUP BY ALL
), groups AS (
    SELECT account, group_name, fiscal_year, sum(ac) AS a, sum(fc) AS f FROM years GROUP BY ALL
)
SELECT years.*, fc * (a - f) / f AS volume_effect, (ac * f - fc * a) / f AS mix_effect
FROM years JOIN groups USING (account, group_name, fiscal_year) WHERE f > 0
