SELECT lookup_id, rate_date AS quote_date, rate, (value_date - rate_date)::INT AS age_days,
    CASE WHEN isfinite(amount) THEN amount * rate END AS home_amount
FROM rate_lookup asked
ASOF LEFT JOIN {{standing_rates}} rates
    ON rates.source = asked.source AND rates.currency = asked.currency AND rate_date <= value_date
