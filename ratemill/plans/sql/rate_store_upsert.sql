SELECT source, currency, rate_date, rate, quote_id, fetched_at,
    CASE WHEN fetched_at < '2024-07-02' THEN 3 WHEN fetched_at < '2025-04-02' THEN 1 ELSE 2 END AS load_no
FROM {{standing_rates}}
