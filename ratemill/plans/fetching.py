"""Jobs that plan the fetcher's requests and audit its fetch attempts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_format,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last_day,
    least,
    length,
    lit,
    max_by,
    replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from ratemill.functions.dates import (
    date_range,
    truncate_to_month,
    previous_month,
    format_request_date,
)
from ratemill.jobs import job
from ratemill.operators.ordering import (
    LastNonNull,
    WindowSum,
    with_window_columns,
    before,
    row_number,
    whole,
)
from ratemill.operators.payloads import (
    FETCH_ORDER,
    deduplicate_attempts,
    is_successful_fetch,
)
from ratemill.operators.skew import build_skew_condition, skew_aware_join
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store
from ratemill.vocabulary import (
    BOTH,
    CSV_SHAPES,
    MONTHLY_GRID,
    PER_CURRENCY_SHAPES,
    PER_DAY_SHAPES,
    REPORT_CURRENCIES,
    REQUEST_KEYS,
)
from ratemill.workspace import run_concurrently

PLANNED_REQUEST_KEYS = ("source", "payload_date", "currency")

# 2^15 registers give a standard error of about 0.6% in a 16 KB sketch.
SKETCH_BITS = 15


def build_planned_requests(runs: DataFrame, specs: DataFrame) -> DataFrame:
    """Build the distinct requests required by runs of known sources, each with its date window and `url`.

    A run covers the previous month. The source's shape determines whether it gets one request per day or
    one padded monthly request, and whether currencies are requested separately or together.
    """
    source_months = (
        runs.select("source", previous_month("as_of").alias("month"))
        .distinct()
        .join(specs, "source")
    )
    is_per_day = col("shape").isin(*PER_DAY_SHAPES)
    is_per_currency = col("shape").isin(*PER_CURRENCY_SHAPES)
    request_dates = when(is_per_day, date_range("month", last_day("month"))).otherwise(
        array("month")
    )
    currencies = when(is_per_currency, lit(list(REPORT_CURRENCIES))).otherwise(
        lit([BOTH])
    )
    day = col("payload_date")
    date_bounds = {
        "date_from": when(is_per_day, day).otherwise(date_sub(day, "pad_days")),
        "date_to": when(is_per_day, day).otherwise(date_add(last_day(day), "pad_days")),
    }
    substitutions = {
        "{from}": format_request_date("date_from"),
        "{to}": format_request_date("date_to"),
        "{currency}": col("currency"),
    }
    url = col("url_template")
    for placeholder, value in substitutions.items():
        url = replace(url, lit(placeholder), value)
    return (
        source_months.withColumn("payload_date", explode(request_dates))
        .withColumn("currency", explode(currencies))
        .withColumns(date_bounds)
        .select(*PLANNED_REQUEST_KEYS, *date_bounds, url.alias("url"))
    )


@job
def request_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the request manifest for the triggered runs, and separately record runs with unknown sources."""
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    unmatched_runs = skew_aware_join(
        landing.runs,
        landing.specs.select("source"),
        ["source"],
        ["run_id"],
        "left_anti",
    )
    manifest, _ = run_concurrently(
        spark,
        partial(
            store.save,
            "request_manifest",
            build_planned_requests(landing.runs, landing.specs),
        ),
        partial(store.save, "runs_of_unknown_sources", unmatched_runs),
    )
    return manifest


@job
def missing_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the planned requests whose first page never returned HTTP 200, so they can be retried.

    Spreadsheet sources are excluded because their downloads do not land as payloads.
    """
    landing = LandingZone(spark, input_dir)
    planned = build_planned_requests(
        landing.runs, landing.specs.filter(col("shape") != MONTHLY_GRID)
    )
    first_pages = landing.payloads.filter(col("page_no") == 1).fillna(
        {"currency": BOTH}
    )
    attempt_stats = (
        deduplicate_attempts(first_pages, "status")
        .groupBy(*PLANNED_REQUEST_KEYS)
        .agg(
            F.max(is_successful_fetch()).alias("is_answered"),
            count("*").alias("n_attempts"),
            F.max(struct(*FETCH_ORDER, "status")).alias("last"),
        )
    )
    unanswered = planned.join(attempt_stats, list(PLANNED_REQUEST_KEYS), "left").filter(
        ~col("is_answered").eqNullSafe(True)
    )
    missing = unanswered.select(
        *PLANNED_REQUEST_KEYS,
        when(col("n_attempts").isNull(), "never_fetched")
        .otherwise("failed")
        .alias("reason"),
        zeroifnull("n_attempts").alias("n_attempts"),
        col("last.status").alias("last_status"),
        col("last.fetched_at").alias("last_fetched_at"),
    )
    return Store.open(spark, output_dir).save("missing_requests", missing)


@job
def fetch_status_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count fetches by status for each source-month, and classify it as `ok`, `partial` or `failed`.

    A CSV source delivers the whole month in one download, so any request that never succeeded fails the month.
    """
    landing = LandingZone(spark, input_dir)
    count_exprs = {
        "n_attempts": count("*"),
        "n_ok": count_if(is_successful_fetch()),
        "n_timeouts": count_if(col("status").isNull()),
        "n_errors": count_if(col("status").isNotNull() & ~is_successful_fetch()),
    }
    attempts_by_request = deduplicate_attempts(landing.payloads, "status").groupBy(
        *REQUEST_KEYS
    )
    monthly_counts = (
        attempts_by_request.agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        .groupBy("source", truncate_to_month("payload_date"))
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            count("*").alias("n_requests"),
            count_if(col("n_ok") == 0).alias("n_unanswered"),
        )
    )
    audit_status = (
        when(col("n_unanswered") == 0, "ok")
        .when((col("n_ok") == 0) | col("shape").isin(*CSV_SHAPES), "failed")
        .otherwise("partial")
    )
    with_shape = monthly_counts.join(
        landing.specs.select("source", "shape"), "source", "left"
    )
    return with_shape.select(*monthly_counts.columns, audit_status.alias("verdict"))


@job
def fetch_retry_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the next successful attempt for each failed fetch, with the retry count and elapsed seconds."""
    payloads = LandingZone(spark, input_dir).payloads
    is_skewed = build_skew_condition(payloads, REQUEST_KEYS)
    numbered = with_window_columns(
        deduplicate_attempts(payloads, "status"),
        REQUEST_KEYS,
        FETCH_ORDER,
        is_skewed,
        place=row_number(),
    )
    next_success = LastNonNull(
        when(is_successful_fetch(), struct("place", *FETCH_ORDER))
    )
    with_next_success = with_window_columns(
        numbered.withColumn("backwards", -col("place")),
        REQUEST_KEYS,
        ["backwards"],
        is_skewed,
        next=next_success,
    )
    recovery_time = (col("next.fetched_at") - col("fetched_at")).cast("interval second")
    return with_next_success.filter(~is_successful_fetch()).select(
        "payload_id",
        "source",
        "status",
        col("next.payload_id").alias("recovered_by"),
        (col("next.place") - col("place")).alias("n_tries"),
        recovery_time.cast("long").alias("wait_seconds"),
    )


@job
def payload_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collapse each request's consecutive identical successful fetches into versions, so only changes need parsing.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    successful_fetches = LandingZone(spark, input_dir).payloads.filter(
        is_successful_fetch()
    )
    is_skewed = build_skew_condition(successful_fetches, REQUEST_KEYS)
    fetches = deduplicate_attempts(
        successful_fetches, unhex(sha2(coalesce("body", lit(b"")), 256)).alias("digest")
    )
    with_prev_digest = with_window_columns(
        fetches,
        REQUEST_KEYS,
        FETCH_ORDER,
        is_skewed,
        earlier=LastNonNull(col("digest"), before),
    )
    is_new = (~col("digest").eqNullSafe(col("earlier"))).cast("int").alias("is_new")
    counters = {
        "version_no": WindowSum(col("is_new")),
        "n_versions": WindowSum(col("is_new"), whole),
    }
    numbered = with_window_columns(
        with_prev_digest.select(*REQUEST_KEYS, *FETCH_ORDER, is_new),
        REQUEST_KEYS,
        FETCH_ORDER,
        is_skewed,
        **counters,
    )
    versions = numbered.groupBy(*REQUEST_KEYS, *counters).agg(
        max_by("payload_id", "is_new").alias("payload_id"),
        count("*").alias("n_fetches"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    is_current = (col("version_no") == col("n_versions")).alias("is_current")
    return versions.select(
        "payload_id",
        "source",
        "payload_date",
        "version_no",
        "n_fetches",
        "first_seen",
        "last_seen",
        is_current,
    )


@job
def approx_distinct_bodies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct payload bodies per shape and month, to measure redundant fetching.

    The rollup totals, labelled `all`, merge the monthly HyperLogLog sketches, so bodies are scanned only once.
    """
    landing = LandingZone(spark, input_dir)
    body_digests = landing.payloads.filter(col("body").isNotNull()).select(
        "payload_id",
        "source",
        "payload_date",
        length("body").alias("n_bytes"),
        xxhash64("body").alias("digest"),
    )
    with_shape = skew_aware_join(
        body_digests,
        landing.specs.select("source", "shape"),
        ["source"],
        ["payload_id"],
        "left",
    )
    monthly_sketches = (
        with_shape.drop("source")
        .distinct()
        .fillna({"shape": "unknown"})
        .groupBy("shape", date_format("payload_date", "yyyy-MM").alias("month_text"))
        .agg(
            count("*").alias("n_payloads"),
            F.sum("n_bytes").alias("n_bytes"),
            hll_sketch_agg("digest", SKETCH_BITS).alias("sketch"),
        )
    )
    totals = monthly_sketches.rollup("shape", "month_text").agg(
        F.sum("n_payloads").alias("n_payloads"),
        F.sum("n_bytes").alias("n_bytes"),
        least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("n_payloads")).alias(
            "n_bodies"
        ),
    )
    return totals.fillna({"shape": "all", "month_text": "all"})
