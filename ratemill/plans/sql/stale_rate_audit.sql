WITH moves AS (
    SELECT *, coalesce(
        usd_rate != lag(usd_rate IGNORE NULLS) OVER history OR eur_rate != lag(eur_rate IGNORE NULLS) OVER history, false
    ) AS has_moved
    FROM {{standing_pairs}}
    WINDOW history AS (PARTITION BY source ORDER BY rate_date)
), days AS (
    SELECT *, sum(has_moved::INT) OVER (PARTITION BY source ORDER BY rate_date) AS stretch FROM moves
)
SELECT source, min(rate_date) AS first_date, max(rate_date) AS last_date, count(*) AS n_days, usd_rate, eur_rate
FROM days
WHERE usd_rate IS NOT NULL AND eur_rate IS NOT NULL
GROUP BY source, usd_rate, eur_rate, stretch
HAVING count(*) >= 4
