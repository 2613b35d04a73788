WITH pairs AS {{standing_pairs}}, calendar AS (
    SELECT source,
        unnest(generate_series(min(month_start), last_day(max(rate_date)), INTERVAL 1 DAY))::DATE AS rate_date
    FROM pairs GROUP BY source
)
SELECT source, date_trunc('month', rate_date)::DATE AS month_start, count(*)::INT AS n_calendar_days,
    count(usd_rate)::INT AS n_usd, count(eur_rate)::INT AS n_eur,
    (count(*) FILTER (usd_rate IS NOT NULL AND eur_rate IS NOT NULL))::INT AS n_both,
    (count(*) FILTER (usd_rate IS NULL AND eur_rate IS NULL))::INT AS n_neither,
    bool_or((usd_rate IS NULL) <> (eur_rate IS NULL)) AS ragged
FROM calendar LEFT JOIN pairs USING (source, rate_date)
GROUP BY 1, 2
