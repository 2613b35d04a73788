SELECT source, currency, rate_date, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_quotes,
    count(DISTINCT rate) AS n_values, min(rate) AS min_rate, max(rate) AS max_rate,
    CASE WHEN n_quotes = 1 THEN 'redelivered' WHEN n_values > 1 THEN 'conflict' ELSE 'refetched' END AS kind
FROM {{rated_quotes}}
WHERE rate_date IS NOT NULL AND currency IS NOT NULL
GROUP BY 1, 2, 3
HAVING n_rows > 1
