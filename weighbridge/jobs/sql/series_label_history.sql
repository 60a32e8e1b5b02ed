WITH months AS (
    SELECT series_id, date_trunc('month', entry_date)::DATE AS valid_from, account, group_name, series, count(*) AS n
    FROM ledger_entries WHERE series_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
    QUALIFY row_number() OVER (
        PARTITION BY series_id, valid_from ORDER BY n DESC, account, group_name, series NULLS FIRST) = 1
), changes AS (
    SELECT * FROM months
    QUALIFY [account, group_name, series]
        IS DISTINCT FROM lag([account, group_name, series]) OVER (PARTITION BY series_id ORDER BY valid_from)
), versions AS (
    SELECT series_id, (row_number() OVER in_order)::INT AS version_no, account, group_name, series, valid_from,
           lead(valid_from) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY series_id ORDER BY valid_from)
)
SELECT v.*, count(*) AS fact_rows,
       count(*) FILTER ([l.account, l.group_name, l.series] IS DISTINCT FROM [v.account, v.group_name, v.series])
           AS overruled_rows
FROM versions v JOIN ledger_entries l
  ON l.series_id = v.series_id AND entry_date >= valid_from AND entry_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
