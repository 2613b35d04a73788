-- The last usable quote of each series and day.
SELECT *, date_trunc('month', rate_date)::DATE AS month_start
FROM {{usable_quotes}}
QUALIFY row_number() OVER (PARTITION BY source, currency, rate_date ORDER BY fetched_at DESC, quote_id DESC) = 1
