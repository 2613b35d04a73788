SELECT source, month_start, (row_number() OVER (PARTITION BY source ORDER BY month_start DESC))::INT AS recency,
    arg_max(usd_rate, rate_date) AS usd_end, avg(usd_rate) AS usd_average,
    arg_max(eur_rate, rate_date) AS eur_end, avg(eur_rate) AS eur_average
FROM {{standing_pairs}}
GROUP BY source, month_start
HAVING count(usd_rate) > 0 AND count(eur_rate) > 0
QUALIFY recency <= 12
