-- The lists are the business order of accounts, groups and series.
WITH ranked AS (
    SELECT DISTINCT series_id, account, group_name, series,
           coalesce(list_position(['Waste Generation', 'Fee and Tax', 'Metro Tonnage', 'Metro Loads',
                                   'Wet Allocation', 'Com Enhancement'], account), 99)::BIGINT AS account_sort,
           coalesce(list_position(['Wet', 'Dry', 'Central', 'South', 'Metro', 'Private'], group_name), 99)::BIGINT
               AS group_sort,
           coalesce(list_position(['Central', 'South', 'Metro', 'Private', 'MSW', 'Res Organics', 'Com Organics',
                                   'Clean wood', 'Yard debris', 'Staffed', 'Automated', 'Minimum', 'Ashgrel',
                                   'Brindlemoor', 'Corvath', 'Dunmarrow', 'Elsworn', 'Farrowdeen', 'Glimmet',
                                   'Special'], series), 99)::BIGINT AS series_sort
    FROM ledger_entries
)
SELECT *, row_number() OVER (
    PARTITION BY account ORDER BY group_sort, group_name, series_sort, series NULLS FIRST, series_id NULLS FIRST
) AS display_order
FROM ranked
