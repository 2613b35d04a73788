WITH fetches AS (
    SELECT *, coalesce(body, ''::BLOB) IS DISTINCT FROM lag(coalesce(body, ''::BLOB)) OVER request AS is_new
    FROM {{attempts}}
    WHERE status = 200
    WINDOW request AS (PARTITION BY source, currency, payload_date, page_no ORDER BY place)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER request AS version_no, lead(place) OVER request IS NULL AS is_last
    FROM fetches
    WINDOW request AS (PARTITION BY source, currency, payload_date, page_no ORDER BY place)
)
SELECT arg_min(payload_id, place) AS payload_id, source, payload_date, version_no, count(*) AS n_fetches,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, bool_or(is_last) AS is_current
FROM numbered
GROUP BY source, currency, payload_date, page_no, version_no
