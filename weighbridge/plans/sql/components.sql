WITH members AS (
    SELECT depth, account, CASE WHEN depth >= 2 THEN group_name END AS group_name,
           CASE WHEN depth = 3 THEN series END AS series, sum(ac) FILTER (fiscal_year = 2020) AS py,
           sum(ac) FILTER (fiscal_year = 2021) AS ac, sum(fc) AS fc
    FROM {{compared_rows}}, (VALUES (1), (2), (3)) depths(depth)
    WHERE fiscal_year = 2021 OR fiscal_year = 2020 AND scenario = 'AC'
    GROUP BY ALL
)
SELECT depth, account, group_name, series,
       concat_ws('>', account, group_name, CASE WHEN depth = 3 THEN coalesce(series, '') END) AS drill_path,
       py, ac, fc, ac - fc AS var_fc, ac - py AS var_py,
       CASE WHEN depth > 1 THEN ac / nullif(sum(ac) OVER siblings, 0) END AS parent_share
FROM members
WINDOW siblings AS (PARTITION BY depth, account, CASE WHEN depth = 3 THEN group_name END)
