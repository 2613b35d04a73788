SELECT source, rate_date,
    avg(rate) FILTER (currency = 'USD') AS usd_rate, avg(rate) FILTER (currency = 'EUR') AS eur_rate,
    count(*) FILTER (currency = 'USD') AS n_usd, count(*) FILTER (currency = 'EUR') AS n_eur
FROM {{usable_quotes}}
WHERE currency IN ('USD', 'EUR')
GROUP BY ALL
