-- The filled cells of all spreadsheets' data rows that stand in a named column.
WITH grid AS (
    SELECT DISTINCT source, fetched_at, row_no, cells, date_format, decimal_style,
        fetched_at = max(fetched_at) OVER (PARTITION BY source) AS is_latest
    FROM sheet_grid JOIN source_spec USING (source)
    WHERE shape = 'monthly_grid'
), filled AS (
    SELECT * EXCLUDE (cell), regexp_replace(cell, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS printed
    FROM (SELECT * EXCLUDE (cells), unnest(cells) AS cell, (generate_subscripts(cells, 1) - 1)::INT AS col_no FROM grid)
    WHERE printed <> ''
), formats (date_format, pattern, reading) AS (
    VALUES ('dd.MM.yyyy', '\d\d?\.\d\d?\.\d{4}', '%d.%m.%Y'), ('yyyy-MM-dd', '\d{4}-\d\d?-\d\d?', '%Y-%m-%d'),
        ('dd/MM/yyyy', '\d\d?/\d\d?/\d{4}', '%d/%m/%Y'), ('MM/dd/yyyy', '\d\d?/\d\d?/\d{4}', '%m/%d/%Y')
), periods AS (
    SELECT source, fetched_at, row_no,
        CASE WHEN reading = '%m/%d/%Y' THEN try_strptime(printed, '%m/%d/%Y')
            ELSE try_strptime(printed, ['%d.%m.%Y', '%Y-%m-%d', '%d/%m/%Y']) END::DATE AS period
    FROM filled JOIN formats USING (date_format)
    WHERE row_no >= 3 AND col_no = 0 AND regexp_full_match(printed, pattern)
), names AS (
    SELECT source, fetched_at, measure.col_no,
        arg_max(heading.printed, heading.col_no) || ' - ' || measure.printed AS column_name
    FROM filled measure JOIN filled heading USING (source, fetched_at)
    WHERE measure.row_no = 2 AND heading.row_no = 0 AND measure.col_no >= greatest(heading.col_no, 1)
    GROUP BY source, fetched_at, measure.col_no, measure.printed
), named_columns AS (
    SELECT *, col_no = min(col_no) OVER (PARTITION BY source, fetched_at, column_name) AS is_leftmost FROM names
)
SELECT source, fetched_at, is_latest, is_leftmost, row_no, col_no, period, column_name,
    printed AS cell_text, {{printed_number}} AS figure
FROM filled JOIN periods USING (source, fetched_at, row_no) JOIN named_columns USING (source, fetched_at, col_no)
WHERE year(period) >= 1
