SELECT source, date_trunc('month', payload_date)::DATE AS month_start,
    count(*) AS n_attempts,
    count(*) FILTER (status = 200) AS n_ok,
    count(*) FILTER (status IS NULL) AS n_timeouts,
    count(*) FILTER (status <> 200) AS n_errors,
    count(DISTINCT (currency, payload_date, page_no)) AS n_requests,
    n_requests - count(DISTINCT (currency, payload_date, page_no)) FILTER (status = 200) AS n_unanswered,
    CASE WHEN n_unanswered = 0 THEN 'ok'
        WHEN n_ok = 0 OR any_value(shape) IN ('wide_csv', 'long_csv') THEN 'failed'
        ELSE 'partial' END AS verdict
FROM {{attempts}} LEFT JOIN source_spec USING (source)
GROUP BY 1, 2
