WITH RECURSIVE months AS MATERIALIZED (
    SELECT source, list((rate_date, rate) ORDER BY rate_date) AS days, count(DISTINCT rate) AS n_values
    FROM {{standing_rates}}
    WHERE currency = 'USD'
    GROUP BY source, month_start
), links AS MATERIALIZED (
    SELECT DISTINCT a.source AS linked_from, b.source AS linked_to FROM months a JOIN months b USING (days)
    WHERE a.n_values >= 10
), reach AS (
    SELECT source, source AS reached FROM months
    UNION
    SELECT source, linked_to FROM reach JOIN links ON reached = linked_from
)
SELECT source, min(reached) AS group_source, count(DISTINCT reached) AS group_size FROM reach GROUP BY source
