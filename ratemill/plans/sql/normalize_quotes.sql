SELECT quote_id, source, rate_date, currency, rate,
    CASE WHEN decimal_style IS NULL THEN 'unknown_source'
        WHEN rate_date IS NULL THEN 'no_date'
        WHEN currency IS NULL THEN 'no_currency'
        WHEN coalesce(printed, '') = '' THEN 'missing_rate'
        WHEN rate IS NULL THEN 'bad_number'
        ELSE 'usable' END AS verdict
FROM {{rated_quotes}}
