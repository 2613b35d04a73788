SELECT lookup_id, quote_id, rate_date AS quote_date, rate
FROM rate_lookup asked
LEFT JOIN {{usable_quotes}} quotes
    ON quotes.source = asked.source AND quotes.currency = asked.currency
    AND rate_date <= value_date AND fetched_at <= asked_at
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY rate_date DESC, fetched_at DESC, quote_id DESC) = 1
