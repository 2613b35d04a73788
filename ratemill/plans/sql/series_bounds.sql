WITH gaps AS (
    SELECT *, lead(rate_date) OVER (PARTITION BY source, currency ORDER BY rate_date) - rate_date - 1 AS gap
    FROM {{standing_rates}}
)
SELECT source, currency, min(rate_date) AS first_date, max(rate_date) AS last_date, count(*) AS n_days,
    arg_max(rate, rate_date) AS last_rate, coalesce(max(gap), 0)::INT AS longest_gap,
    first(rate_date + 1 ORDER BY gap DESC, rate_date) FILTER (gap > 0) AS gap_start,
    (max(max(rate_date)) OVER () - max(rate_date))::INT AS days_behind
FROM gaps
GROUP BY source, currency
