WITH considered AS (
    SELECT rule_id, quantity, rule_id = min(rule_id) OVER (PARTITION BY row_no, account, decides) AS wins
    FROM {{rule_matches}}
    QUALIFY bool_or(decides = 'keep') OVER (PARTITION BY row_no, account)
)
SELECT rule_id, account, decides, count(wins) AS matched_rows, count(*) FILTER (wins) AS won_rows,
       sum(quantity) FILTER (wins) AS won_quantity
FROM series_rules LEFT JOIN considered USING (rule_id)
GROUP BY ALL
