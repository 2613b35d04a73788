"""Streaming views that are updated incrementally from raw payloads."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ratemill.functions.dates import truncate_to_month
from ratemill.functions.expressions import value_for_currency
from ratemill.functions.numbers import to_number
from ratemill.jobs import job
from ratemill.operators.entries import (
    explode_entries,
    parse_layout_lines,
    quarantined,
    filter_valid_entries,
)
from ratemill.operators.layouts import json_rate_text
from ratemill.operators.payloads import (
    FETCH_ORDER,
    best_attempts,
    parse_current_pages,
    is_successful_fetch,
    with_body_text,
    with_source_spec,
)
from ratemill.operators.reports import get_summary_lines
from ratemill.operators.skew import (
    build_skew_condition,
    skew_aware_join,
    repartition_small_input,
)
from ratemill.plans.harvest import REPORT, Harvest, write_tables
from ratemill.sources.store import Store, StoredTable, Table
from ratemill.streaming.views import LiveView, PayloadLog
from ratemill.vocabulary import (
    EUR,
    JSON_RATE,
    REPORT_CURRENCIES,
    SOURCE_MONTH_KEYS,
    USD,
)
from ratemill.workspace import run_concurrently, stage

PARSED_PAGES = Table("parsed_pages", order=("payload_date", "page_no"))
CURRENCY_PAIRS = Table("currency_pairs", order=("payload_date",))

_ENTRY_SCHEMA = "payload_id bigint, entry_no int, currency string, source string"
_QUOTE_LOG_SCHEMA = (
    f"{_ENTRY_SCHEMA}, rate_date date, rate double, fetched_at timestamp_ntz"
)
_QUARANTINE_LOG_SCHEMA = f"{_ENTRY_SCHEMA}, reason string, rate_text string, date_text string, fetched_at timestamp_ntz"


class _SuccessfulPayloadView(LiveView):
    landed_table = "raw_payload"

    def wanted(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_successful_fetch())


class QuoteLog(_SuccessfulPayloadView):
    """A log of quotes from every successful fetch, including superseded ones. Invalid entries are quarantined."""

    def absorb(self, batch_df: DataFrame, store: Store) -> None:
        pages_df = with_body_text(
            with_source_spec(
                repartition_small_input(batch_df, "payload_id"), self.landing.specs
            )
        )
        entries_df = stage(
            explode_entries(pages_df.withColumn("lines", parse_layout_lines()))
        )
        run_concurrently(
            self.spark,
            partial(_open_quote_log(store).append, filter_valid_entries(entries_df)),
            partial(_open_quarantine_log(store).append, quarantined(entries_df)),
        )

    def read(self) -> DataFrame:
        return _open_quote_log(self.store).read()

    @property
    def quarantine(self) -> PayloadLog:
        return _open_quarantine_log(self.store)


def _open_quote_log(store: Store) -> PayloadLog:
    return PayloadLog(store, "quote_log", _QUOTE_LOG_SCHEMA)


def _open_quarantine_log(store: Store) -> PayloadLog:
    return PayloadLog(store, "quarantine_log", _QUARANTINE_LOG_SCHEMA)


class LiveReport(_SuccessfulPayloadView):
    """The monthly reports of all sources.

    The current payload of each request is stored in parsed form, so that a source-month can be rebuilt
    without reparsing any pages.
    """

    def absorb(self, batch_df: DataFrame, store: Store) -> None:
        parsed_df = parse_current_pages(
            batch_df, self.landing.specs, lines=parse_layout_lines()
        )
        incoming_df = stage(
            parsed_df.withColumn("month_start", truncate_to_month("payload_date"))
        )
        pages_table = store[PARSED_PAGES]
        affected_keys_df = incoming_df.select(*SOURCE_MONTH_KEYS).distinct()
        current_df = incoming_df
        if pages_table.exists():
            affected_keys_df = stage(affected_keys_df)
            existing_df = skew_aware_join(
                pages_table.read_near(affected_keys_df),
                affected_keys_df,
                SOURCE_MONTH_KEYS,
                ["payload_id"],
                "left_semi",
            )
            current_df = stage(best_attempts(incoming_df.unionByName(existing_df)))

        entries_df = explode_entries(current_df.drop("month_start"))
        report_df = Harvest(
            entries_df, build_skew_condition(entries_df, SOURCE_MONTH_KEYS)
        ).report()
        write_tables(
            store,
            {PARSED_PAGES: current_df, REPORT: report_df},
            partial(StoredTable.replace, keys=affected_keys_df),
        )

    def read(self) -> DataFrame:
        return get_summary_lines(self.store[REPORT].read())


class CurrencyPairs(_SuccessfulPayloadView):
    """The latest USD and EUR responses for each JSON source and day."""

    def wanted(self, stream_df: DataFrame) -> DataFrame:
        return (
            super().wanted(stream_df).filter(col("currency").isin(*REPORT_CURRENCIES))
        )

    def absorb(self, batch_df: DataFrame, store: Store) -> None:
        responses_df = repartition_small_input(
            with_source_spec(batch_df, self.landing.specs, [JSON_RATE]),
            "payload_id",
            read_from=batch_df,
        )
        response = struct(*FETCH_ORDER, to_number("rate_text").alias("rate"))
        currency_columns = (
            value_for_currency(currency, response).alias(currency)
            for currency in REPORT_CURRENCIES
        )
        rate_text_df = with_body_text(responses_df).withColumn(
            "rate_text", json_rate_text("body_text")
        )
        incoming_df = stage(
            rate_text_df.select(
                "source",
                "payload_date",
                truncate_to_month("payload_date"),
                *currency_columns,
            )
        )

        def get_latest_responses(combined_df: DataFrame) -> DataFrame:
            grouped_by_day = combined_df.groupBy(*SOURCE_MONTH_KEYS, "payload_date")
            return grouped_by_day.agg(
                *(F.max(currency).alias(currency) for currency in REPORT_CURRENCIES)
            )

        store[CURRENCY_PAIRS].merge(incoming_df, get_latest_responses)

    def read(self) -> DataFrame:
        def is_either_null(field: str) -> Column:
            return col(USD)[field].isNull() | col(EUR)[field].isNull()

        state = (
            when(is_either_null("payload_id"), "waiting")
            .when(is_either_null("rate"), "unreadable")
            .otherwise("paired")
        )
        fields = (
            col(currency)[field].alias(f"{currency.lower()}_{field}")
            for field in ("payload_id", "rate")
            for currency in REPORT_CURRENCIES
        )
        return (
            self.store[CURRENCY_PAIRS]
            .read()
            .select("source", "payload_date", *fields, state.alias("state"))
        )


@job
def stream_payload_quotes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming payloads and append their quotes to a log exactly once."""
    return QuoteLog(spark, input_dir, output_dir).catch_up()


@job
def stream_monthly_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each source's monthly report as pages, retries and reruns arrive, and return the monthly averages."""
    return LiveReport(spark, input_dir, output_dir).catch_up()


@job
def stream_currency_pairs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair each day's USD and EUR responses, which arrive separately, and flag days that are still missing one."""
    return CurrencyPairs(spark, input_dir, output_dir).catch_up()
