-- Every day of the ledger's whole calendar years.
SELECT unnest(generate_series(make_date(year(min(entry_date)), 1, 1), make_date(year(max(entry_date)), 12, 31),
                              INTERVAL 1 DAY))::DATE AS calendar_date
FROM ledger_entries
