WITH crosses AS (
    SELECT source, rate_date, eur_rate / usd_rate AS cross_rate
    FROM {{standing_pairs}}
    WHERE usd_rate > 0 AND eur_rate > 0
), days AS (
    SELECT rate_date, median(cross_rate) AS consensus, count(*) AS n_sources FROM crosses GROUP BY rate_date
)
SELECT source, rate_date, cross_rate, consensus, cross_rate / consensus AS ratio, n_sources
FROM crosses JOIN days USING (rate_date)
WHERE n_sources >= 3 AND (ratio < 0.99 OR ratio > 1.01)
