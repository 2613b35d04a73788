-- Each fetch attempt once, with its place among those of its request.
SELECT *,
    row_number() OVER (PARTITION BY source, currency, payload_date, page_no ORDER BY fetched_at, payload_id) AS place
FROM (SELECT DISTINCT * FROM raw_payload)
