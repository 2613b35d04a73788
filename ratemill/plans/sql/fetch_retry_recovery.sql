WITH attempts AS {{attempts}}
SELECT failure.payload_id, failure.source, failure.status,
    success.payload_id AS recovered_by,
    success.place - failure.place AS n_tries,
    (epoch_us(success.fetched_at) - epoch_us(failure.fetched_at)) // 1000000 AS wait_seconds
FROM attempts failure
LEFT JOIN attempts success ON success.source = failure.source AND success.currency IS NOT DISTINCT FROM failure.currency
    AND success.payload_date = failure.payload_date AND success.page_no = failure.page_no
    AND success.status = 200 AND success.place > failure.place
WHERE failure.status IS DISTINCT FROM 200
QUALIFY row_number() OVER (PARTITION BY failure.payload_id ORDER BY success.place) = 1
