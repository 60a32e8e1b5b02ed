SELECT account, fiscal_year, count(*) AS source_rows, count(*) FILTER (is_surplus) AS surplus_rows,
       sum(quantity) AS ledger_amount, sum(quantity) FILTER (is_surplus) AS surplus_amount,
       sum(quantity) FILTER (NOT is_surplus) AS net_amount
FROM {{posted_rows}} GROUP BY ALL
