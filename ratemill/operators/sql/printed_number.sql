-- The number that the trimmed text `printed` spells in `decimal_style`.
list_filter(
    [try_cast(regexp_extract(
        replace(printed, ',', CASE decimal_style WHEN 'comma' THEN '.' WHEN 'thousands' THEN '' ELSE ',' END),
        '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
    ) AS DOUBLE)],
    lambda number: isfinite(number) AND decimal_style IS NOT NULL
)[1]
