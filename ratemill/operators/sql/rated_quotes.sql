-- Each archived quote once, with the number of rows that it was landed as, its trimmed text and its number.
SELECT *, {{printed_number}} AS rate
FROM (
    SELECT *, regexp_replace(rate_text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS printed
    FROM (SELECT *, count(*) AS n_copies FROM quote_archive GROUP BY ALL)
    LEFT JOIN (SELECT source, decimal_style, fill FROM source_spec) USING (source)
)
