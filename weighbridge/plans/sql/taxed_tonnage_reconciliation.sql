WITH delivered AS (
    SELECT [entity_key] AS entity, month_start, sum(tons) AS delivered_tons, true AS has_deliveries
    FROM {{delivery_lines}} WHERE is_closed AND material_key IN ('wet msw', 'dry msw', 'dry residual') GROUP BY ALL
), taxed AS (
    SELECT [lower(rtrim(entity, ' '))] AS entity, date_trunc('month', submission_date)::DATE AS month_start,
           sum(units) AS taxed_tons, true AS has_fees
    FROM fees WHERE lower(rtrim(rate_type, ' ')) = 'full et' AND submission_date BETWEEN '2015-07-01' AND '2021-10-31'
    GROUP BY ALL
)
SELECT entity[1] AS entity_key, month_start,
       CASE WHEN has_deliveries AND has_fees THEN 'both' WHEN has_fees THEN 'fees_only' ELSE 'deliveries_only' END
           AS presence,
       delivered_tons, taxed_tons, coalesce(delivered_tons, 0) - coalesce(taxed_tons, 0) AS gap_tons,
       sum(gap_tons) OVER (PARTITION BY entity ORDER BY month_start) AS running_gap
FROM delivered FULL JOIN taxed USING (entity, month_start)
