WITH RECURSIVE passes AS (
    SELECT source, currency, month_start, list(rate) AS rates, list(rate) AS kept, 0 AS n_rounds
    FROM {{standing_rates}}
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT source, currency, month_start, rates, remaining, n_rounds + 1
    FROM (
        SELECT *, list_filter(kept, lambda rate: abs(rate - list_avg(kept)) <= 3 * list_stddev_samp(kept)) AS remaining
        FROM passes
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(remaining) < len(kept)
)
SELECT source, currency, month_start, len(rates)::INT AS n_days, list_avg(rates) AS plain_avg,
    len(kept)::INT AS n_kept, list_avg(kept) AS robust_avg, n_rounds
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY source, currency, month_start)
