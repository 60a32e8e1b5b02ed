WITH current AS (
    SELECT *, count(DISTINCT [tons]) OVER (PARTITION BY delivery_id) > 1 AS is_corrected
    FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id
        ORDER BY received_at DESC, tons DESC NULLS LAST, report_year DESC NULLS LAST, report_month DESC NULLS LAST,
                 material DESC NULLS LAST) = 1
)
SELECT CASE WHEN report_year BETWEEN 1 AND 9999 AND report_month BETWEEN 1 AND 12
            THEN make_date(report_year, report_month, 1) END AS month_start,
       lower(rtrim(material, ' ')) AS material_key, count(*) AS delivery_count, sum(tons) AS tons,
       count(*) FILTER (is_corrected) AS corrected_count
FROM current GROUP BY ALL
