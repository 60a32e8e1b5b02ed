SELECT * FROM {{built_ledger}}
