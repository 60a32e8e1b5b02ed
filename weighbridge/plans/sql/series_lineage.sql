WITH RECURSIVE members AS (
    SELECT DISTINCT series_id, account, group_name, series FROM ledger_entries WHERE series_id IS NOT NULL
), links AS (
    SELECT a.series_id AS one, b.series_id AS other FROM members a JOIN members b USING (account, group_name, series)
), reach AS (
    SELECT series_id, series_id AS relative FROM members
    UNION SELECT series_id, other FROM reach JOIN links ON relative = one
), actuals AS (
    SELECT series_id AS relative, sum(amount) FILTER (scenario = 'AC') AS ac FROM ledger_entries GROUP BY 1
)
SELECT series_id, min(relative) AS family_id, count(*) AS family_size, sum(ac) AS family_ac
FROM reach JOIN actuals USING (relative) GROUP BY series_id
