"""Jobs for sources that publish a spreadsheet of pre-aggregated monthly figures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    shiftleft,
    size,
    struct,
    when,
)

from ratemill.jobs import job
from ratemill.operators import grids
from ratemill.operators.grids import (
    YEAR_TABLE_COLUMNS,
    extract_data_rows,
    get_downloads,
    lacking_columns,
    unpivot_cells,
    build_year_table,
)
from ratemill.operators.ordering import (
    LastNonNull,
    with_window_columns,
    before,
    top_n_per_group,
)
from ratemill.operators.payloads import is_successful_fetch
from ratemill.operators.skew import (
    build_skew_condition,
    skew_aware_join,
    repartition_small_input,
)
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store, Table
from ratemill.sources.workbooks import read_first_sheets
from ratemill.vocabulary import MONTHLY_GRID
from ratemill.workspace import run_concurrently, stage, temporary_staging

YEAR_TABLES = Table("year_tables", order=("row_no",), monthly=False)


def latest_year_tables(landing: LandingZone) -> DataFrame:
    """Compute and materialize the twelve-month table from each source's latest download."""
    return stage(
        build_year_table(
            landing.grids, get_downloads(landing.grids, landing.specs, latest_only=True)
        )
    )


@temporary_staging()
def publish_year_tables(landing: LandingZone, store: Store) -> DataFrame:
    """Overwrite the twelve-month table for each source that has a download, and record those with missing columns."""
    latest = get_downloads(landing.grids, landing.specs, latest_only=True)
    with store.transaction() as txn:
        stored, _ = run_concurrently(
            landing.spark,
            partial(
                txn[YEAR_TABLES].replace,
                build_year_table(landing.grids, latest),
                latest.select("source"),
            ),
            partial(txn.save, "lacking_columns", lacking_columns(latest)),
        )
    return stored


@job
def grid_last_twelve(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the last twelve complete rows of month-end and average rates from each source's latest spreadsheet."""
    stored = publish_year_tables(
        LandingZone(spark, input_dir), Store.open(spark, output_dir)
    )
    return stored.select("source", "row_no", "period_text", *YEAR_TABLE_COLUMNS)


@job
@temporary_staging()
def xlsx_download_year_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the twelve-month table used for the output workbooks from each source's latest valid XLSX download.

    A file is valid if it has HTTP status 200, is an intact workbook and has the four required columns. A source with
    no valid file keeps its existing rows. `sheet_file_quarantine` lists invalid files with their rejection reason,
    and `bad_latest_downloads` lists the subset that are their source's latest download.
    """
    landing = LandingZone(spark, input_dir)
    newest_first = [desc("fetched_at"), desc("file_id")]
    formats = landing.specs.select("source", "shape", "date_format", "decimal_style")
    files = skew_aware_join(
        repartition_small_input(landing.files, "file_id"),
        formats,
        ["source"],
        ["file_id"],
        "left",
    )
    files = files.filter(coalesce("shape", lit(MONTHLY_GRID)) == MONTHLY_GRID)
    successful = files.filter(is_successful_fetch() & col("shape").isNotNull()).select(
        "file_id", col("body").alias("content")
    )
    sheet_rows, errors = read_first_sheets(successful, "file_id")
    grid_rows = grids.number_grid_rows(sheet_rows)

    reason = (
        when(col("shape").isNull(), "unknown_source")
        .when(~is_successful_fetch(), "failed")
        .when(col("error").isNotNull(), "unreadable")
        .when(size("lacking_columns") > 0, "lacking_columns")
    )
    file_metadata = (
        files.drop("body")
        .join(errors, "file_id", "left")
        .join(grids.extract_file_headers(grid_rows), "file_id", "left")
    )
    validation_results = stage(
        file_metadata.distinct()
        .select("*", grids.missing_column_names())
        .withColumn("reason", reason)
    )
    latest_valid = stage(
        top_n_per_group(
            validation_results.filter("reason IS NULL"), ["source"], newest_first
        ).drop("rank")
    )

    def get_invalid_files(df: DataFrame) -> DataFrame:
        missing_columns = when(
            col("reason") == "lacking_columns", array_join("lacking_columns", ", ")
        )
        detail = coalesce("error", missing_columns).alias("detail")
        return df.dropna(subset="reason").select(
            "file_id", "source", "status", "fetched_at", "reason", detail
        )

    with Store.open(spark, output_dir).transaction() as txn:
        stored, *_ = run_concurrently(
            spark,
            partial(
                txn[YEAR_TABLES].replace,
                grids.build_file_year_table(grid_rows, latest_valid),
                latest_valid.select("source"),
            ),
            partial(
                txn.save, "sheet_file_quarantine", get_invalid_files(validation_results)
            ),
            partial(
                txn.save,
                "bad_latest_downloads",
                get_invalid_files(
                    top_n_per_group(validation_results, ["source"], newest_first)
                ),
            ),
        )
    return stored.dropna(subset="file_id").select(
        "source", "row_no", "file_id", "period_text", *YEAR_TABLE_COLUMNS
    )


@job
def grid_unpivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot each source's latest spreadsheet into one row per period, currency and measure."""
    landing = LandingZone(spark, input_dir)
    latest = get_downloads(landing.grids, landing.specs, latest_only=True)
    return unpivot_cells(extract_data_rows(landing.grids, latest).distinct()).drop(
        "fetched_at"
    )


@job
def grid_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find published figures that changed since the previous download that contained them.

    Figures are matched by period and column name, so reordered rows and columns do not count as changes.
    """
    landing = LandingZone(spark, input_dir)
    downloads = get_downloads(landing.grids, landing.specs)
    figure_keys = ("source", "period", "column_name")
    last_row_then_leftmost = shiftleft(col("row_no").cast("long"), 32) - col("col_no")
    figures = (
        unpivot_cells(extract_data_rows(landing.grids, downloads))
        .groupBy(*figure_keys, "fetched_at")
        .agg(
            max_by(
                "figure", when(col("figure").isNotNull(), last_row_then_leftmost)
            ).alias("figure")
        )
        .filter(col("figure").isNotNull())
    )
    # A figure appears once per download, so only sources with very many downloads can skew the window partitions.
    previous = LastNonNull(struct("fetched_at", "figure"), before)
    history = with_window_columns(
        figures,
        figure_keys,
        ["fetched_at"],
        build_skew_condition(downloads, ["source"]),
        earlier=previous,
    )
    return history.filter(col("earlier.figure") != col("figure")).select(
        *figure_keys,
        "fetched_at",
        col("earlier.fetched_at").alias("previous_fetched_at"),
        col("earlier.figure").alias("old_figure"),
        col("figure").alias("new_figure"),
    )
