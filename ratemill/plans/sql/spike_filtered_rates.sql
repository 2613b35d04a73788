WITH RECURSIVE rates AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY source, currency ORDER BY rate_date) AS day_no
    FROM {{standing_rates}}
    WHERE rate > 0
), walk AS (
    SELECT source, currency, day_no, rate_date, rate, true AS accepted, rate AS clean_rate, 0 AS rejected_in_a_row
    FROM rates WHERE day_no = 1
    UNION ALL
    SELECT source, currency, day_no, rate_date, rate, is_accepted,
        CASE WHEN is_accepted THEN rate ELSE clean_rate END,
        CASE WHEN is_accepted THEN 0 ELSE rejected_in_a_row + 1 END
    FROM (
        SELECT rates.*, clean_rate, rejected_in_a_row,
            greatest(rates.rate, clean_rate) / least(rates.rate, clean_rate) <= 1.2
                OR rejected_in_a_row = 3 AS is_accepted
        FROM walk JOIN rates
            ON rates.source = walk.source AND rates.currency = walk.currency AND rates.day_no = walk.day_no + 1
    )
)
SELECT source, currency, rate_date, rate, accepted, clean_rate FROM walk
