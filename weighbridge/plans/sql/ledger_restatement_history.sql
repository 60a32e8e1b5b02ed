WITH changes AS (
    SELECT account, series_id, month_start,
           greatest(received_at::DATE + 1, (month_start + INTERVAL 1 MONTH)::DATE) AS valid_from,
           count(*) AS new_rows, sum(quantity) AS added
    FROM {{posted_rows}} GROUP BY ALL
)
SELECT account, series_id, month_start, valid_from, lead(valid_from) OVER versions AS valid_to,
       (row_number() OVER versions)::INT AS version_no, new_rows, sum(added) OVER versions AS amount
FROM changes
WINDOW versions AS (PARTITION BY account, series_id, month_start ORDER BY valid_from)
