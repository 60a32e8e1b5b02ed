-- The measure rows once per drill-down depth, without the labels below it.
SELECT * REPLACE (CASE WHEN depth >= 2 THEN group_name END AS group_name, CASE WHEN depth = 3 THEN series END AS series)
FROM {{measure_rows}}, (VALUES (1), (2), (3)) depths(depth)
