SELECT *, ac - fc AS var_fc, (ac - fc) / nullif(fc, 0) AS ratio_fc,
       ac - py AS var_py, (ac - py) / nullif(py, 0) AS ratio_py,
       year_type || year_no || ' Actuals (AC) vs Prev Yr (PY) & Forecasts (FC)' AS subtitle
FROM (
    SELECT year_type, year_no, account, sum(ac) AS ac, sum(fc) AS fc, sum(py) AS py FROM {{measure_rows}} GROUP BY ALL
)
