SELECT *, 0::BIGINT AS faulty_files, 0::BIGINT AS misleading_files
FROM (
    SELECT 'deliveries' AS source_table, count(*) AS row_count, NULL::DATE AS earliest, NULL::DATE AS latest FROM deliveries
    UNION ALL SELECT 'fees', count(*), min(submission_date), max(submission_date) FROM fees
    UNION ALL SELECT 'forecasts', count(*), min(forecast_date), max(forecast_date) FROM forecasts
    UNION ALL SELECT 'ledger_entries', count(*), min(entry_date), max(entry_date) FROM ledger_entries
)
