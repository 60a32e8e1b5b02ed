-- Deliveries and fees in one shape, each with its date.
SELECT 'deliveries' AS source_table, delivery_id AS row_id,
       CASE WHEN report_year BETWEEN 1 AND 9999 AND report_month BETWEEN 1 AND 12
            THEN make_date(report_year, report_month, 1) END AS entry_date,
       tons AS quantity, received_at, material, entity, origin,
       NULL::VARCHAR AS revenue_type, NULL::VARCHAR AS rate_type
FROM deliveries
UNION ALL
SELECT 'fees', fee_id, submission_date, units, received_at, NULL, entity, NULL, revenue_type, rate_type
FROM fees
