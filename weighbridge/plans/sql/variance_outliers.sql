WITH points AS (
    SELECT series_id, month_start, ac, fc, ac - fc AS var_fc,
           median(ac - fc) OVER (PARTITION BY series_id) AS median_var
    FROM {{id_months}} WHERE ac - fc IS NOT NULL
), spreads AS (
    SELECT series_id, median(abs(var_fc - median_var)) AS mad FROM points GROUP BY 1 HAVING count(*) >= 12
)
SELECT *, (var_fc - median_var) / mad AS score
FROM points JOIN spreads USING (series_id)
WHERE mad > 0 AND abs(var_fc - median_var) > 6 * mad
