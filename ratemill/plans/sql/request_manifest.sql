WITH months AS (
    SELECT DISTINCT source_spec.*, (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE AS first_day,
        shape IN ('daily_table', 'labelled_page', 'json_rate') AS by_day
    FROM run_request JOIN source_spec USING (source)
), days AS (
    SELECT *, first_day + unnest(range(CASE WHEN by_day THEN day(last_day(first_day)) ELSE 1 END))::INT AS payload_date
    FROM months
), requests AS (
    SELECT *,
        unnest(CASE WHEN shape IN ('class_cells', 'paged_class', 'json_rate') THEN ['USD', 'EUR'] ELSE ['BOTH'] END)
            AS currency,
        CASE WHEN by_day THEN payload_date ELSE first_day - pad_days END AS date_from,
        CASE WHEN by_day THEN payload_date ELSE last_day(first_day) + pad_days END AS date_to
    FROM days
), printed AS (
    SELECT *, list_transform([date_from, date_to], lambda d: CASE request_format
        WHEN 'dd.MM.yyyy' THEN strftime(d, '%d.%m.%Y') WHEN 'yyyy-MM-dd' THEN strftime(d, '%Y-%m-%d')
        WHEN 'dd/MM/yyyy' THEN strftime(d, '%d/%m/%Y') WHEN 'MM/dd/yyyy' THEN strftime(d, '%m/%d/%Y')
        WHEN 'd/M/yyyy' THEN strftime(d, '%-d/%-m/%Y') WHEN 'd,M,yyyy' THEN strftime(d, '%-d,%-m,%Y') END) AS ends
    FROM requests
)
SELECT source, payload_date, currency, date_from, date_to,
    replace(replace(replace(url_template, '{from}', ends[1]), '{to}', ends[2]), '{currency}', currency) AS url
FROM printed
