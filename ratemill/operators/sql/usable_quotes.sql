SELECT quote_id, source, currency, rate_date, rate, fetched_at
FROM {{rated_quotes}}
WHERE rate_date IS NOT NULL AND currency IS NOT NULL AND rate IS NOT NULL
