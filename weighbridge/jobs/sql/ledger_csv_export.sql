-- The character class is what code page 1252 can hold.
SELECT scenario, entry_date, series_id, account, group_name, series, amount
FROM (
    SELECT entry_date, amount,
           nullif(regexp_replace(regexp_replace(COLUMNS(* EXCLUDE (entry_date, amount)), '[\r\n]', ' ', 'g'),
                                 '[^\x00-\x7F\x81\x8D\x8F\x90\x9D\xA0-\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '?', 'g'), '')
    FROM ledger_entries
)
