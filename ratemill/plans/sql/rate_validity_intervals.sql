WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY source, currency ORDER BY rate_date)
        - row_number() OVER (PARTITION BY source, currency, rate ORDER BY rate_date) AS run
    FROM {{standing_rates}}
)
SELECT source, currency, min(rate_date) AS valid_from,
    lead(min(rate_date)) OVER (PARTITION BY source, currency ORDER BY min(rate_date)) AS valid_to,
    rate, count(*) AS n_quoted_days
FROM runs
GROUP BY source, currency, rate, run
