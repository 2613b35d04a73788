WITH points AS (
    SELECT source, currency, month_start, 12 * year(month_start) + month(month_start) AS x, ln(median(rate)) AS y
    FROM {{standing_rates}}
    WHERE rate > 0
    GROUP BY 1, 2, 3
)
SELECT source, currency, count(*)::INT AS n_months, exp(regr_slope(y, x)) AS monthly_factor,
    (max(month_start) + INTERVAL 1 MONTH)::DATE AS next_month,
    exp(regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1)) AS projected_rate
FROM points
GROUP BY source, currency
HAVING count(*) >= 3
