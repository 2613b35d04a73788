"""Jobs for historical rate lookups and currency conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, datediff, last, when

from ratemill.functions.dates import truncate_to_month
from ratemill.functions.numbers import finite_or_null, is_finite
from ratemill.jobs import job
from ratemill.operators.lookups import with_point_in_time_quote, with_effective_rate
from ratemill.operators.ordering import up_to
from ratemill.operators.quotes import get_effective_rates
from ratemill.sources.landing import LandingZone
from ratemill.vocabulary import SERIES_KEYS, SERIES_DAY_KEYS


@job
def asof_rate_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of join each lookup to the latest rate on or before its value date, however old, and convert its amount."""
    landing = LandingZone(spark, input_dir)
    lookups = landing.lookups.drop("asked_at")
    return with_effective_rate(
        lookups, get_effective_rates(landing.quotes, landing.specs)
    ).select(
        "lookup_id",
        col("match.rate_date").alias("quote_date"),
        "match.rate",
        datediff("value_date", "match.rate_date").alias("age_days"),
        (finite_or_null("amount") * col("match.rate")).alias("home_amount"),
    )


@job
def known_at_rate_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the point-in-time rate for each lookup as of `asked_at`, ignoring later fetches and corrections."""
    landing = LandingZone(spark, input_dir)
    joined = with_point_in_time_quote(
        landing.lookups.drop("amount"), landing.quotes, landing.specs
    )
    return joined.select(
        "lookup_id",
        "match.quote_id",
        col("rate_date").alias("quote_date"),
        "match.rate",
    )


@job
def convert_at_monthly_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each month's amounts to the home currency at both the monthly average rate and the daily rates.

    Amounts are pre-aggregated by day, so even a heavily skewed series has at most two rows per day.
    """
    landing = LandingZone(spark, input_dir)
    daily_amounts = (
        landing.lookups.dropna(subset=["currency", "value_date"])
        .filter(is_finite("amount"))
        .groupBy(*SERIES_KEYS, col("value_date").alias("rate_date"))
        .agg(count("*").alias("n_lookups"), F.sum("amount").alias("amount"))
    )
    rates = get_effective_rates(landing.quotes, landing.specs).select(
        *SERIES_DAY_KEYS, "rate"
    )
    rates_first_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        "rate_date", asc_nulls_last("rate")
    )
    effective_rate = last("rate", ignorenulls=True).over(up_to(rates_first_window))
    priced = rates.unionByName(daily_amounts, allowMissingColumns=True).withColumn(
        "in_force", effective_rate
    )
    monthly_totals = priced.groupBy(*SERIES_KEYS, truncate_to_month("rate_date")).agg(
        F.sum("n_lookups").alias("n_lookups"),
        F.sum("amount").alias("total_amount"),
        avg("rate").alias("avg_rate"),
        (F.sum("amount") * avg("rate")).alias("at_average"),
        F.sum(col("amount") * col("in_force")).alias("at_daily"),
        F.sum(when(col("in_force").isNull(), col("n_lookups")).otherwise(0)).alias(
            "n_unpriced"
        ),
    )
    return monthly_totals.filter(col("n_lookups") > 0)
