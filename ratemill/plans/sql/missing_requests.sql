SELECT planned.source, planned.payload_date, planned.currency,
    CASE WHEN count(payload_id) = 0 THEN 'never_fetched' ELSE 'failed' END AS reason,
    count(payload_id) AS n_attempts,
    last(status ORDER BY fetched_at, payload_id) AS last_status,
    max(fetched_at) AS last_fetched_at
FROM {{request_manifest}} planned
JOIN source_spec ON source_spec.source = planned.source AND shape <> 'monthly_grid'
LEFT JOIN {{attempts}} tried ON tried.source = planned.source AND tried.payload_date = planned.payload_date
    AND coalesce(tried.currency, 'BOTH') = planned.currency AND page_no = 1
GROUP BY 1, 2, 3
HAVING count(*) FILTER (status = 200) = 0
