WITH first_view AS (
    SELECT source, currency, rate_date, rate AS first_rate
    FROM {{usable_quotes}}
    WHERE fetched_at < last_day(rate_date) + 2
    QUALIFY row_number() OVER (PARTITION BY source, currency, rate_date ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT source, currency, month_start,
    (count(*) FILTER (first_rate IS NULL))::INT AS n_added, (count(*) FILTER (first_rate <> rate))::INT AS n_changed,
    avg(first_rate) AS first_avg, avg(rate) AS final_avg
FROM {{standing_rates}} LEFT JOIN first_view USING (source, currency, rate_date)
GROUP BY 1, 2, 3
HAVING n_added + n_changed > 0
