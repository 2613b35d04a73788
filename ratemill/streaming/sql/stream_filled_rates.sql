WITH rates AS {{standing_rates}}, calendar AS (
    SELECT source, currency, unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM rates GROUP BY source, currency
)
SELECT source, currency, calendar.rate_date, rate, rates.rate_date AS quote_date
FROM calendar ASOF JOIN rates USING (source, currency, rate_date)
