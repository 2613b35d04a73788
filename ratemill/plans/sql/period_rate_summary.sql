SELECT source, currency, period_kind, date_trunc(period_kind, rate_date)::DATE AS period_start, count(*) AS n_days,
    arg_min(rate, rate_date) AS open_rate, arg_max(rate, rate_date) AS close_rate,
    min(rate) AS low_rate, max(rate) AS high_rate, avg(rate) AS avg_rate
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period_kind FROM {{standing_rates}})
GROUP BY ALL
