WITH failures AS (
    SELECT *,
        fetched_at > lag(fetched_at) OVER (PARTITION BY source ORDER BY fetched_at) + INTERVAL 10 MINUTES AS is_apart
    FROM {{attempts}}
    WHERE status IS DISTINCT FROM 200
), numbered AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY source ORDER BY fetched_at) AS outage_no FROM failures
)
SELECT source, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_failures,
    count(*) - count(status) AS n_timeouts
FROM numbered
GROUP BY source, outage_no
