WITH quotes AS (
    SELECT * FROM {{rated_quotes}}
    WHERE currency IN ('USD', 'EUR') AND rate_date IS NOT NULL AND (fill = 'text' OR rate IS NOT NULL)
), counting AS (
    SELECT * FROM quotes
    WHERE printed <> ''
    QUALIFY row_number() OVER (PARTITION BY source, currency, rate_date ORDER BY fetched_at DESC, quote_id DESC) = 1
), calendar AS (
    SELECT source, fill IN ('text', 'number') AS carries,
        unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS day
    FROM quotes GROUP BY source, fill
), days AS (
    SELECT calendar.source, date_trunc('month', day)::DATE AS month_start, day,
        CASE WHEN carries OR usd.rate_date = day THEN usd.rate END AS usd_rate,
        CASE WHEN carries OR eur.rate_date = day THEN eur.rate END AS eur_rate
    FROM calendar
    ASOF LEFT JOIN (FROM counting WHERE currency = 'USD') usd ON usd.source = calendar.source AND usd.rate_date <= day
    ASOF LEFT JOIN (FROM counting WHERE currency = 'EUR') eur ON eur.source = calendar.source AND eur.rate_date <= day
    WHERE carries OR day IN (usd.rate_date, eur.rate_date)
)
SELECT source, month_start, (row_number() OVER (PARTITION BY source, month_start ORDER BY day))::INT AS line_no,
    strftime(day, '%d.%m.%Y') AS date_text, usd_rate, eur_rate
FROM days
UNION ALL
SELECT source, month_start, (count(*) + 1)::INT, 'Среднее за месяц', avg(usd_rate), avg(eur_rate)
FROM days GROUP BY source, month_start
