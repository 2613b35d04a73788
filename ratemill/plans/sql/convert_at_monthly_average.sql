WITH amounts AS (
    SELECT source, currency, date_trunc('month', value_date)::DATE AS month_start, count(*) AS n_lookups,
        sum(amount) AS total_amount, sum(home_amount) AS at_daily, count(*) - count(rate) AS n_unpriced
    FROM rate_lookup JOIN {{asof_rate_lookup}} USING (lookup_id)
    WHERE currency IS NOT NULL AND value_date IS NOT NULL AND isfinite(amount)
    GROUP BY ALL
)
SELECT source, currency, month_start, n_lookups, total_amount, avg_rate, total_amount * avg_rate AS at_average,
    at_daily, n_unpriced
FROM amounts LEFT JOIN {{monthly_average_change}} USING (source, currency, month_start)
