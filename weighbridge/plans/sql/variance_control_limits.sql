WITH RECURSIVE passes AS (
    SELECT account, count(*) AS point_count, 0 AS round_count, list((ac - fc) / fc) AS kept
    FROM {{path_months}} WHERE ac IS NOT NULL AND fc > 0 GROUP BY account
    UNION ALL
    SELECT account, point_count, round_count + 1, closer
    FROM (
        SELECT *, [v FOR v IN kept IF abs(v - centre) <= 3.000000000003 * deviation OR deviation = 0] AS closer
        FROM (SELECT *, list_avg(kept) AS centre, list_stddev_pop(kept) AS deviation FROM passes)
    )
    WHERE len(closer) < len(kept)
)
SELECT account, point_count, len(kept) AS kept_count, round_count, list_avg(kept) AS centre,
       centre - 3 * list_stddev_pop(kept) AS lower_limit, centre + 3 * list_stddev_pop(kept) AS upper_limit
FROM passes
QUALIFY round_count = max(round_count) OVER (PARTITION BY account)
