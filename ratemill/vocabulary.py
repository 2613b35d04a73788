"""Constants and key columns shared across the library."""

# Report currencies, and the marker for a request that covers both.
USD = "USD"
EUR = "EUR"
REPORT_CURRENCIES = (USD, EUR)
RATE_COLUMNS = {"usd_rate": USD, "eur_rate": EUR}
BOTH = "BOTH"

# Matches any three-letter uppercase currency code.
CURRENCY_CODE_PATTERN = r"\A[A-Z]{3}\z"

# Report labels for the monthly summary line and the sheet of twelve published months.
SUMMARY_LABEL = "Среднее за месяц"
YEAR_SHEET_NAME = "Курс за год"

HTTP_OK = 200

# Source layouts (shapes). `ratemill.operators.layouts` defines how rates are extracted from them.
DAILY_TABLE = "daily_table"
RANGE_TABLE = "range_table"
LABELLED_PAGE = "labelled_page"
CLASS_CELLS = "class_cells"
PAGED_CLASS = "paged_class"
PAGED_TABLE = "paged_table"
JSON_RATE = "json_rate"
WIDE_CSV = "wide_csv"
LONG_CSV = "long_csv"
MONTHLY_GRID = "monthly_grid"

HTML_SHAPES = (
    DAILY_TABLE,
    RANGE_TABLE,
    LABELLED_PAGE,
    CLASS_CELLS,
    PAGED_CLASS,
    PAGED_TABLE,
)
CSV_SHAPES = (WIDE_CSV, LONG_CSV)
PAYLOAD_SHAPES = (*HTML_SHAPES, JSON_RATE, *CSV_SHAPES)
PER_DAY_SHAPES = (DAILY_TABLE, LABELLED_PAGE, JSON_RATE)
PER_CURRENCY_SHAPES = (CLASS_CELLS, PAGED_CLASS, JSON_RATE)

# Key columns for a request, a rate series, a series-day, a source-day and a source's monthly report.
REQUEST_KEYS = ("source", "currency", "payload_date", "page_no")
SERIES_KEYS = ("source", "currency")
SERIES_DAY_KEYS = (*SERIES_KEYS, "rate_date")
SOURCE_DAY_KEYS = ("source", "rate_date")
SOURCE_MONTH_KEYS = ("source", "month_start")
