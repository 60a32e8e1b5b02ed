SELECT *, ac - fc AS var_fc, (ac - fc) / nullif(fc, 0) AS ratio_fc,
       ac - py AS var_py, (ac - py) / nullif(py, 0) AS ratio_py
FROM (
    SELECT year_type, account, through_date, sum(ac) AS ac, sum(fc) AS fc, sum(py) AS py
    FROM {{measure_rows}}, (SELECT max(entry_date) AS through_date FROM ledger_entries WHERE scenario = 'AC')
    WHERE year_no = open_year AND entry_date <= through_date
    GROUP BY ALL
)
