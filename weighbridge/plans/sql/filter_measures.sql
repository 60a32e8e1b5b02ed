WITH visible AS (
    SELECT filter_id, l.scenario, amount, entry_date, f.scenario IS NULL OR f.scenario = l.scenario AS in_scenario,
           year(entry_date) + (year_type IS DISTINCT FROM 'CY' AND month(entry_date) >= 7)::INT AS year_no,
           coalesce(len(year_list), 0) = 0 OR list_contains(year_list, year_no) AS in_years,
           coalesce(len(year_list), 0) = 0 OR list_contains(year_list, year_no + 1) AS before_years,
           entry_date < CASE year_type WHEN 'CY' THEN DATE '2021-01-01' WHEN 'FY' THEN DATE '2021-07-01' END AS done
    FROM report_filters f
    JOIN {{visible_paths}} p USING (filter_id)
    JOIN ledger_entries l
      ON l.account = p.account AND l.group_name = p.group_name AND l.series IS NOT DISTINCT FROM p.series
)
SELECT filter_id, sum(amount) FILTER (in_years AND in_scenario) AS total,
       sum(amount) FILTER (in_years AND v.scenario = 'AC') AS ac,
       sum(amount) FILTER (in_years AND v.scenario = 'FC') AS fc,
       sum(amount) FILTER (before_years AND v.scenario = 'AC'
                           AND year(entry_date) < (SELECT year(max(entry_date)) FROM ledger_entries)) AS py,
       sum(amount) FILTER (in_years AND done AND v.scenario = 'AC') AS ac_completed,
       sum(amount) FILTER (in_years AND done AND v.scenario = 'FC') AS fc_completed,
       (count(*) FILTER (in_years AND in_scenario AND v.scenario = 'AC') > 0)::INT AS any_actuals
FROM report_filters LEFT JOIN visible v USING (filter_id)
GROUP BY filter_id
