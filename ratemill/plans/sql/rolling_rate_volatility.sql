WITH moves AS (
    SELECT *, ln(rate / lag(rate) OVER (PARTITION BY source, currency ORDER BY rate_date)) AS move
    FROM {{standing_rates}}
    WHERE rate > 0
)
SELECT source, currency, rate_date, avg(rate) OVER recent AS moving_avg, (count(move) OVER recent)::INT AS n_moves,
    stddev_samp(move) OVER recent AS volatility
FROM moves
WINDOW recent AS (PARTITION BY source, currency ORDER BY rate_date RANGE INTERVAL 29 DAYS PRECEDING)
