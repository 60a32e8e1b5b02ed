WITH named AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_no, lower(name) AS master_key
    FROM (SELECT *, trim(regexp_replace(entity, '[\x09-\x0D\x20\xA0]+', ' ', 'g'), ' ') AS name FROM {{source_rows}})
    WHERE name != ''
),
masters AS (
    SELECT master_key, first(name ORDER BY row_count DESC, name) AS entity_name
    FROM (SELECT master_key, name, count(*) AS row_count FROM named GROUP BY ALL)
    GROUP BY master_key
),
-- Every row twice: as written under its own number, and with the master's name under the negative of that.
variants AS (
    SELECT * FROM named
    UNION ALL SELECT named.* REPLACE (entity_name AS entity, -line_no AS line_no) FROM named JOIN masters USING (master_key)
),
placed AS (
    WITH deliveries AS (
        SELECT *, line_no AS delivery_id, 1 AS report_year, 1 AS report_month, quantity AS tons
        FROM variants WHERE source_table = 'deliveries'
    ),
    fees AS (
        SELECT *, line_no AS fee_id, entry_date AS submission_date, quantity AS units
        FROM variants WHERE source_table = 'fees'
    )
    SELECT abs(row_id) AS line_no, account, series_id FROM {{classified_rows}}
),
misfiled AS (SELECT line_no FROM placed GROUP BY line_no, account, series_id HAVING count(*) = 1)
SELECT master_key, entity_name, count(DISTINCT entity) AS spelling_count,
       count(*) FILTER (source_table = 'deliveries') AS delivery_rows,
       count(*) FILTER (source_table = 'fees') AS fee_rows,
       count(*) FILTER (line_no IN (FROM misfiled)) AS misfiled_rows
FROM named JOIN masters USING (master_key)
GROUP BY ALL
