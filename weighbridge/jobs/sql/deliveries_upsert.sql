SELECT *, min(received_at) OVER (PARTITION BY delivery_id) AS first_received_at
FROM deliveries
QUALIFY row_number() OVER (
    PARTITION BY delivery_id
    ORDER BY received_at DESC, tons DESC NULLS LAST, report_year DESC NULLS LAST, report_month DESC NULLS LAST,
             material DESC NULLS LAST, entity DESC NULLS LAST, origin DESC NULLS LAST) = 1
