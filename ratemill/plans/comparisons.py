"""Compare rates across sources to detect outliers and mirrored sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    sha2,
    size,
    sort_array,
    struct,
    try_divide,
    unhex,
    unix_date,
    when,
)

from ratemill.functions.dates import truncate_to_month
from ratemill.jobs import job
from ratemill.operators.components import connected_components
from ratemill.operators.medians import with_daily_median
from ratemill.operators.quotes import compute_cross_rates, get_effective_rates
from ratemill.operators.skew import skew_aware_join
from ratemill.sources.landing import LandingZone
from ratemill.vocabulary import SOURCE_DAY_KEYS, USD
from ratemill.workspace import stage


@job
def cross_rate_outliers(
    spark: SparkSession, input_dir: str, tolerance: float = 0.01, min_sources: int = 3
) -> DataFrame:
    """Find sources whose implied EUR/USD rate deviates from the daily median of all sources by more than `tolerance`.

    The home currency cancels out of the cross rate, so all sources should report nearly the same value.
    """
    landing = LandingZone(spark, input_dir)
    cross_rates = with_daily_median(
        stage(compute_cross_rates(landing.quotes, landing.specs)), "cross_rate"
    )
    ratio = try_divide("cross_rate", "median")
    outliers = cross_rates.filter(
        (col("n_rows") >= min_sources) & ~ratio.between(1 - tolerance, 1 + tolerance)
    )
    consensus = col("median").alias("consensus")
    n_sources = col("n_rows").alias("n_sources")
    return outliers.select(
        *SOURCE_DAY_KEYS, "cross_rate", consensus, ratio.alias("ratio"), n_sources
    )


@job
def mirror_source_groups(
    spark: SparkSession, input_dir: str, min_distinct_rates: int = 10
) -> DataFrame:
    """Group sources that republish each other's USD rates, directly or transitively.

    Two sources share an edge if they have an identical month with enough distinct rates to rule out a currency peg.
    Months are matched by hash, and each source links to one representative per hash to avoid a pairwise self-join.
    """
    landing = LandingZone(spark, input_dir)
    rates = get_effective_rates(
        landing.quotes.filter(col("currency") == USD), landing.specs
    )
    # Add zero to normalize -0.0 to 0.0; they are numerically equal but cast to different strings.
    daily_rate = struct(
        unix_date("rate_date").alias("day"), (col("rate") + 0.0).alias("rate")
    )
    monthly_rates = rates.groupBy("source", truncate_to_month("rate_date")).agg(
        sort_array(collect_list(daily_rate)).alias("days")
    )
    has_enough_distinct_rates = size(array_distinct("days.rate")) >= min_distinct_rates
    digest = when(
        has_enough_distinct_rates, unhex(sha2(col("days").cast("string"), 256))
    )
    digests = stage(monthly_rates.select("source", digest.alias("digest")))

    eligible_digests = digests.dropna()
    digest_groups = eligible_digests.groupBy("digest").agg(
        F.min("source").alias("first"), count("*").alias("n_sources")
    )
    edges = skew_aware_join(
        eligible_digests,
        digest_groups.filter(col("n_sources") > 1),
        ["digest"],
        ["source"],
    ).select("source", "first")
    mirrors = connected_components(edges).toDF("source", "group_source")

    group_sizes = mirrors.groupBy("group_source").agg(
        (count("*") + 1).alias("group_size")
    )
    group_members = skew_aware_join(
        mirrors, group_sizes, ["group_source"], ["source"]
    ).unionByName(group_sizes.withColumn("source", col("group_source")))
    sources = digests.select("source").distinct().join(group_members, "source", "left")
    return sources.withColumn(
        "group_source", coalesce("group_source", "source")
    ).fillna({"group_size": 1})
