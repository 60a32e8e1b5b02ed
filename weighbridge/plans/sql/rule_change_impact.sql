WITH both_rules AS (
    SELECT * REPLACE ('old' || account AS account) FROM series_rules
    UNION ALL BY NAME
    SELECT * REPLACE ('new' || account AS account) FROM proposed_rules
), placed AS (
    WITH series_rules AS (FROM both_rules) FROM {{posted_rows}}
), paired AS (
    SELECT row_no, account[4:] AS name, month_start, quantity,
           any_value([series_id, group_name, series]) FILTER (account[:3] = 'old') AS was,
           any_value([series_id, group_name, series]) FILTER (account[:3] = 'new') AS becomes
    FROM placed GROUP BY ALL
)
SELECT name AS account, month_start,
       CASE WHEN was IS NULL THEN 'added' WHEN becomes IS NULL THEN 'dropped'
            WHEN was[1] IS DISTINCT FROM becomes[1] THEN 'moved' ELSE 'relabelled' END AS change_type,
       was[1] AS old_series_id, was[2] AS old_group_name, was[3] AS old_series,
       becomes[1] AS new_series_id, becomes[2] AS new_group_name, becomes[3] AS new_series,
       count(*) AS source_rows, sum(quantity) AS amount
FROM paired WHERE was IS DISTINCT FROM becomes GROUP BY ALL
