SELECT received_at::DATE AS received_day, lower(rtrim(rate_type, ' ')) AS rate_key, count(*) AS line_count,
       sum(units) AS units, count(*) FILTER (submission_date IS NULL) AS undated_lines,
       count(*) FILTER (restates) AS restating_lines, sum(units) FILTER (restates) AS restating_units,
       min(submission_date) FILTER (restates) AS oldest_restated
FROM (SELECT *, last_day(submission_date) < received_at::DATE AS restates FROM fees)
GROUP BY ALL
