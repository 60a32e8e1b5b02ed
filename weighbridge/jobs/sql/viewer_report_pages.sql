WITH seen AS (
    SELECT filter_id, year_type, m.account, ac, fc, py,
           month_start + INTERVAL (CASE year_type WHEN 'CY' THEN 0 ELSE 6 END) MONTH AS shifted
    FROM report_filters
    JOIN {{visible_paths}} p USING (filter_id)
    JOIN {{model_months}} m
      ON m.account = p.account AND m.group_name = p.group_name AND m.series IS NOT DISTINCT FROM p.series
    WHERE coalesce(len(year_list), 0) = 0 OR list_contains(year_list, year(shifted))
), pages AS (
    SELECT filter_id, 'overview' AS page, account, 0 AS period_no, sum(ac) AS ac, sum(fc) AS fc, sum(py) AS py
    FROM seen GROUP BY filter_id, account
    UNION ALL
    SELECT filter_id, 'trend', account, month(shifted)::INT, sum(ac), sum(fc), NULL FROM seen GROUP BY ALL
    UNION ALL
    SELECT filter_id, 'history', account, year(shifted)::INT, sum(ac), sum(fc), NULL FROM seen
    WHERE year(shifted) < CASE year_type WHEN 'CY' THEN 2021 WHEN 'FY' THEN 2022 END GROUP BY ALL
)
SELECT * FROM pages WHERE coalesce(ac, fc, py) IS NOT NULL
