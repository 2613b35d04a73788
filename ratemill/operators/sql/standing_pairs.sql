SELECT source, rate_date, month_start,
    max(rate) FILTER (currency = 'USD') AS usd_rate,
    max(rate) FILTER (currency = 'EUR') AS eur_rate
FROM {{standing_rates}}
WHERE currency IN ('USD', 'EUR')
GROUP BY ALL
