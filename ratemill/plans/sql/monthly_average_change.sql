WITH months AS (
    SELECT source, currency, month_start, count(*) AS n_days, avg(rate) AS avg_rate FROM {{standing_rates}} GROUP BY ALL
)
SELECT months.*, months.avg_rate / nullif(last_month.avg_rate, 0) AS month_ratio,
    months.avg_rate / nullif(last_year.avg_rate, 0) AS year_ratio
FROM months
LEFT JOIN months last_month ON last_month.source = months.source AND last_month.currency = months.currency
    AND last_month.month_start + INTERVAL 1 MONTH = months.month_start
LEFT JOIN months last_year ON last_year.source = months.source AND last_year.currency = months.currency
    AND last_year.month_start + INTERVAL 1 YEAR = months.month_start
