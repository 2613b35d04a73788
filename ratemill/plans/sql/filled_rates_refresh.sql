WITH old_rates AS (
    SELECT * FROM {{usable_quotes}}
    WHERE fetched_at < '2025-07-02'
    QUALIFY row_number() OVER (PARTITION BY source, currency, rate_date ORDER BY fetched_at DESC, quote_id DESC) = 1
), old_calendar AS (
    SELECT source, currency, unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date
    FROM old_rates GROUP BY source, currency
), old_days AS (
    SELECT source, currency, old_calendar.rate_date, rate AS old_rate
    FROM old_calendar ASOF JOIN old_rates USING (source, currency, rate_date)
)
SELECT source, currency, rate_date, CASE WHEN old_rate IS NULL THEN 'insert' ELSE 'update' END AS change,
    old_rate, rate AS new_rate
FROM {{stream_filled_rates}} LEFT JOIN old_days USING (source, currency, rate_date)
WHERE old_rate IS DISTINCT FROM rate
