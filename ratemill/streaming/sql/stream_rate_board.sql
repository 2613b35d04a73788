SELECT source, currency, rate_date, rate, quote_id, lag(rate) OVER series AS previous_rate,
    avg(rate) OVER same_month AS month_avg, (count(*) OVER same_month)::INT AS n_days
FROM {{standing_rates}}
WINDOW series AS (PARTITION BY source, currency ORDER BY rate_date),
    same_month AS (PARTITION BY source, currency, month_start)
QUALIFY lead(rate_date) OVER series IS NULL
