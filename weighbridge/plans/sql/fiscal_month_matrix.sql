SELECT account, group_name, series, scenario, year(entry_date + INTERVAL 6 MONTH)::INT AS fiscal_year,
       sum(amount) FILTER (m = 7) AS m_jul, sum(amount) FILTER (m = 8) AS m_aug, sum(amount) FILTER (m = 9) AS m_sep,
       sum(amount) FILTER (m = 10) AS m_oct, sum(amount) FILTER (m = 11) AS m_nov, sum(amount) FILTER (m = 12) AS m_dec,
       sum(amount) FILTER (m = 1) AS m_jan, sum(amount) FILTER (m = 2) AS m_feb, sum(amount) FILTER (m = 3) AS m_mar,
       sum(amount) FILTER (m = 4) AS m_apr, sum(amount) FILTER (m = 5) AS m_may, sum(amount) FILTER (m = 6) AS m_jun,
       sum(amount) AS year_total, count(DISTINCT m) FILTER (amount IS NOT NULL)::INT AS months_filled
FROM (SELECT *, month(entry_date) AS m FROM ledger_entries)
GROUP BY ALL
