WITH latest AS (
    SELECT * FROM {{grid_cells}} WHERE is_latest AND is_leftmost
)
SELECT source, row_no, strftime(a.period, '%d.%m.%Y') AS period_text,
    a.figure AS usd_end, b.figure AS usd_average, c.figure AS eur_end, d.figure AS eur_average
FROM latest a
JOIN latest b USING (source, row_no) JOIN latest c USING (source, row_no) JOIN latest d USING (source, row_no)
WHERE a.column_name = 'US Dollar - End of Month' AND b.column_name = 'US Dollar - Monthly Average'
    AND c.column_name = 'EURO - End of Month' AND d.column_name = 'EURO - Monthly Average'
QUALIFY row_number() OVER (PARTITION BY source ORDER BY row_no DESC) <= 12
