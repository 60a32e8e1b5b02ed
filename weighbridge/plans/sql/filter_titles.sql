WITH names AS (
    SELECT filter_id,
           CASE WHEN count(DISTINCT account) = 1 THEN min(account) END AS account_name,
           CASE WHEN count(DISTINCT group_name) = 1 THEN min(group_name) END AS group_name,
           CASE WHEN count(DISTINCT [series]) = 1 THEN coalesce(min(series), '') END AS series_name
    FROM {{visible_paths}} GROUP BY filter_id
), viewers AS (
    SELECT *, list_unique([[label] FOR label IN group_list]) = 1 AS one_group,
           list_unique([[label] FOR label IN series_list]) = 1 AS one_series,
           CASE WHEN list_unique(year_list) = 1
                THEN CASE WHEN year_type = 'CY' THEN 'CY' ELSE 'FY' END || list_max(year_list) ELSE '' END AS year_label
    FROM report_filters
)
SELECT filter_id,
       concat_ws('>', coalesce(account_name, 'All'), CASE WHEN one_group THEN coalesce(group_name, 'All') END,
                 CASE WHEN one_group AND one_series THEN coalesce(series_name, 'All') END) AS drill_path,
       year_label || ' Actuals (AC) vs Prev Yr (PY) & Forecasts (FC)' AS overview_title,
       year_label || ' Components: (PY, AC and FC)' AS components_title,
       year_label || ' X month: (AC, FC)' AS trend_title,
       'Previous ' || CASE WHEN year_type = 'CY' THEN 'Calendar' ELSE 'Fiscal' END || ' Years: (AC, FC)'
           AS history_title
FROM viewers LEFT JOIN names USING (filter_id)
