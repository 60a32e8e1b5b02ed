WITH RECURSIVE errors AS (
    SELECT series_id, month_start, (ac - fc) / fc AS e,
           row_number() OVER (PARTITION BY series_id ORDER BY month_start) AS step
    FROM {{id_months}} WHERE ac IS NOT NULL AND fc > 0
), chart AS (
    SELECT DISTINCT series_id, NULL::DATE AS month_start, 0::BIGINT AS step, 0::DOUBLE AS up, 0::DOUBLE AS down,
           false AS alarm
    FROM errors
    UNION ALL
    SELECT n.series_id, n.month_start, n.step, greatest(0, if(c.alarm, 0, c.up) + e - 0.05) AS next_up,
           greatest(0, if(c.alarm, 0, c.down) - e - 0.05) AS next_down,
           round(next_up, 9) > 0.5 OR round(next_down, 9) > 0.5
    FROM chart c JOIN errors n ON n.series_id = c.series_id AND n.step = c.step + 1
)
SELECT series_id, month_start, row_number() OVER (PARTITION BY series_id ORDER BY step)::INT AS alarm_no,
       if(round(up, 9) > 0.5, 'over', 'under') AS direction, if(round(up, 9) > 0.5, up, down) AS drift
FROM chart WHERE alarm
