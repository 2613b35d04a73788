"""A live view of outages: periods of repeated fetch failures for a source."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    sequence,
    timestamp_diff,
    trunc,
    window,
)

from ratemill.functions.dates import utc_timestamp_literal, truncate_to_month
from ratemill.jobs import job
from ratemill.operators.ordering import before
from ratemill.operators.payloads import is_successful_fetch
from ratemill.sources.store import Store, StoredTable, Table
from ratemill.streaming.views import LiveView, PayloadLog
from ratemill.vocabulary import SOURCE_MONTH_KEYS
from ratemill.workspace import stage

# Outages are partitioned by end month, so a failure never affects a month before `fetched_at - MAX_FAILURE_GAP`.
OUTAGES = Table("outages", order=("started_at",))

# Failures that are at most this far apart belong to the same outage.
MAX_FAILURE_GAP = dt.timedelta(minutes=10)

_FAILURE_SCHEMA = (
    "payload_id bigint, source string, status int, fetched_at timestamp_ntz"
)


class FetchOutages(LiveView):
    """Outages per source. A late-arriving failure can extend an outage or merge two into one."""

    landed_table = "raw_payload"

    def wanted(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~is_successful_fetch()).select(
            "payload_id", "source", "status", "fetched_at"
        )

    def absorb(self, batch: DataFrame, store: Store) -> None:
        failures = PayloadLog(store, "failure_log", _FAILURE_SCHEMA).append(batch)
        # Failures in one `MAX_FAILURE_GAP` window share an outage, so pre-aggregate to one row per source and window.
        intervals = failures.groupBy(
            "source", window("fetched_at", f"{MAX_FAILURE_GAP.seconds} seconds")
        ).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("n_failures"),
            count_if(col("status").isNull()).alias("n_timeouts"),
        )
        table = store[OUTAGES]
        intervals = intervals.drop("window")
        if not table.exists():
            table.overwrite(_merge_intervals(intervals))
            return
        adjacent_df = stage(_find_adjacent_outages(table, failures))
        merged_df = stage(
            _merge_intervals(intervals.unionByName(adjacent_df.drop("month_start")))
        )
        table.replace(
            merged_df,
            keys=adjacent_df.unionByName(merged_df).select(
                *SOURCE_MONTH_KEYS, "started_at"
            ),
        )

    def read(self) -> DataFrame:
        return self.store[OUTAGES].read().drop("month_start")


def _find_adjacent_outages(table: StoredTable, failures: DataFrame) -> DataFrame:
    """Return the stored outages within `MAX_FAILURE_GAP` of a new failure from the same source."""
    fetched_at = col("fetched_at")
    # The ranges around a time bucket's first and last failure cover those of all the failures between them.
    search_ranges = failures.groupBy(
        "source", _time_bucket(fetched_at).alias("slot")
    ).agg(
        (F.min(fetched_at) - MAX_FAILURE_GAP).alias("earliest"),
        (F.max(fetched_at) + MAX_FAILURE_GAP).alias("latest"),
    )
    since = failures.agg(trunc(F.min(fetched_at - MAX_FAILURE_GAP), "month")).first()[0]
    existing_df = table.read_near(failures, since or dt.date.max)
    time_buckets = sequence(
        _time_bucket(col("started_at")) - 1, _time_bucket(col("ended_at")) + 1
    )
    candidates = existing_df.withColumn("slot", explode(time_buckets)).join(
        search_ranges, ["source", "slot"]
    )
    return (
        candidates.filter("started_at <= latest AND ended_at >= earliest")
        .select(existing_df.columns)
        .distinct()
    )


def _time_bucket(timestamp: Column) -> Column:
    return floor(
        timestamp_diff("second", utc_timestamp_literal(dt.datetime.min), timestamp)
        / MAX_FAILURE_GAP.seconds
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge failure intervals that are at most `MAX_FAILURE_GAP` apart into outages."""
    source_window = Window.partitionBy("source").orderBy("started_at")
    is_new_outage = (
        col("started_at")
        > F.max("ended_at").over(before(source_window)) + MAX_FAILURE_GAP
    )
    return (
        intervals.withColumn("is_apart", is_new_outage)
        .withColumn("outage_no", count_if("is_apart").over(source_window))
        .groupBy("source", "outage_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_failures").alias("n_failures"),
            F.sum("n_timeouts").alias("n_timeouts"),
            truncate_to_month(F.max("ended_at")),
        )
        .drop("outage_no")
    )


@job
def stream_fetch_outages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize incoming failed fetches into outages per source. Successful fetches do not end an outage."""
    return FetchOutages(spark, input_dir, output_dir).catch_up()
