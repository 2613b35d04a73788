SELECT source, currency, date_trunc('month', rate_date)::DATE AS month_start,
    count(*)::INT AS n_calendar_days, avg(rate) AS calendar_mean,
    (count(*) FILTER (quote_date = rate_date))::INT AS n_quote_days,
    avg(rate) FILTER (quote_date = rate_date) AS quote_mean,
    calendar_mean / nullif(quote_mean, 0) AS mean_ratio
FROM {{stream_filled_rates}}
GROUP BY 1, 2, 3
