WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(received_at)) - 1, 7, 1),
                                  make_date(year(max(received_at)) + 1, 6, 30), INTERVAL 1 DAY))::DATE AS day
    FROM fees
), numbered AS (
    SELECT day, year(day + INTERVAL 6 MONTH)::INT AS fiscal_year,
           dense_rank() OVER (PARTITION BY fiscal_year ORDER BY date_trunc('week', day))::INT AS fiscal_week
    FROM days
), bounded AS (
    SELECT *, min(day) OVER weeks AS week_start, (count(*) OVER weeks)::INT AS week_days
    FROM numbered WINDOW weeks AS (PARTITION BY fiscal_year, fiscal_week)
), totals AS (
    SELECT lower(rtrim(rate_type, ' ')) AS rate_key, fiscal_year, fiscal_week, week_start, week_days,
           count(*) AS fee_rows, sum(units) AS units
    FROM fees JOIN bounded ON received_at::DATE = day GROUP BY ALL
)
SELECT t.*, p.units AS py_units
FROM totals t LEFT JOIN totals p
  ON p.rate_key IS NOT DISTINCT FROM t.rate_key AND p.fiscal_week = t.fiscal_week AND p.fiscal_year = t.fiscal_year - 1
