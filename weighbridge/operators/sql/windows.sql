-- The governing editions with their windows.
SELECT *, make_date(year(start_date) + 1, 7, 1) AS window_start, make_date(year(start_date) + 2, 6, 1) AS window_end
FROM vintages
WHERE start_date IS NOT NULL AND (vintage_name ILIKE '%annual%' OR vintage_name ILIKE '%fall%')
