WITH rates AS (
    SELECT * FROM {{standing_rates}} WHERE currency IN ('USD', 'EUR')
), calendar AS (
    SELECT source, unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS day
    FROM rates GROUP BY source
)
SELECT calendar.source, day AS rate_date, usd.rate AS usd_rate, eur.rate AS eur_rate,
    coalesce(usd.rate_date < day, false) AS usd_filled, coalesce(eur.rate_date < day, false) AS eur_filled
FROM calendar
ASOF LEFT JOIN (FROM rates WHERE currency = 'USD') usd ON usd.source = calendar.source AND usd.rate_date <= day
ASOF LEFT JOIN (FROM rates WHERE currency = 'EUR') eur ON eur.source = calendar.source AND eur.rate_date <= day
