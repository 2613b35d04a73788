"""Output store: Parquet tables with atomic commits and repeatable partial overwrites.

Data files are immutable. Each write goes to a new folder, and a single small manifest then records the active folders
for all tables in the transaction. Readers resolve tables through the manifest, so they never see uncommitted data.

Tables are partitioned by month and by a hash bucket of the source, and sorted by source within each file. Partitioning
by source and month would create millions of small files. With bucketing, a source-month still maps to one partition,
and replacing it rewrites only that partition. The bucket count is chosen per table and month based on data size.
"""

import bisect
import datetime as dt
import json
import math
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from ratemill import settings
from ratemill.folders import Location
from ratemill.operators.skew import (
    estimate_input_bytes,
    skew_aware_join,
    estimate_num_partitions,
)
from ratemill.workspace import cached, new_staging_path

BUCKET = "source_bucket"
PARTITION_COLUMNS = ("month", BUCKET)

# Resolves rows with the same `PARTITION_COLUMNS`, source and table `order` values in the write task. It must preserve
# `PARTITION_COLUMNS`, and needs no extra shuffle if it groups by all of these keys. Input written with a reducer
# is scanned several times, so it should be materialized or cached.
Reducer = Callable[[DataFrame], DataFrame]

# Approximate size of a value in a Parquet file. Only used to size buckets for rows that are not yet written.
_BYTES_PER_VALUE = 4

# Placeholder `month` partition value for non-monthly tables.
_ALL_MONTHS = "all"

_commit_lock = threading.Lock()


def source_bucket(n_buckets: Column | int, source: Column | str = "source") -> Column:
    """Return the zero-based hash bucket of a source."""
    return pmod(xxhash64(source), lit(n_buckets)).cast("int").alias(BUCKET)


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Rows must have a `source` column, plus `month_start` if the table is `monthly`."""

    name: str
    order: tuple[str, ...] = ()
    monthly: bool = True


@dataclass(frozen=True)
class Store:
    """The output folder of a job. Supports one writing application at a time and any number of readers."""

    root: Location
    _draft: dict | None = None

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None = None) -> "Store":
        """Open the store in `output_dir`, defaulting to a new one in the shared checkpoint folder."""
        return cls(
            Location(spark, str(output_dir))
            if output_dir
            else new_staging_path(spark, "output")
        )

    def __getitem__(self, table: Table) -> "StoredTable":
        return StoredTable(self, table)

    @contextmanager
    def transaction(self) -> Iterator["Store"]:
        """Yield a store whose writes are committed atomically when the outermost transaction exits successfully."""
        txn = self if self._draft is not None else Store(self.root, {})
        yield txn
        if txn is not self and txn._draft:
            with _commit_lock:
                n_commits = self._count_commits()
                self._commit(n_commits).create_text(
                    json.dumps(self._manifest(n_commits) | txn._draft)
                )

    def note(self, name: str, default: Any = None) -> Any:
        """Return a manifest entry: a table version or a job's progress metadata."""
        return self._entries().get(name, default)

    def set_note(self, name: str, value: Any) -> None:
        with self.transaction() as txn:
            txn._draft[name] = value

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table, such as a list of findings, and read it back."""
        version = _new_version()
        df.write.parquet((self.root / name / version).path)
        self.set_note(name, version)
        return self.root.spark.read.schema(df.schema).parquet(
            (self.root / name / version).path
        )

    def load(self, name: str) -> DataFrame:
        """Read a table written by `save`, or all tables with the prefix `<name>/`."""
        versions = {
            table: version
            for table, version in self._entries().items()
            if f"{table}/".startswith(f"{name}/")
        }
        if not versions:
            raise FileNotFoundError(
                f"No table {name} has been written to {self.root.path}"
            )
        return self.root.spark.read.parquet(
            *((self.root / table / version).path for table, version in versions.items())
        )

    def _entries(self) -> dict:
        return self._manifest(self._count_commits()) | (self._draft or {})

    def _manifest(self, n_commits: int) -> dict:
        return json.loads(self._commit(n_commits - 1).read_text()) if n_commits else {}

    def _commit(self, commit_no: int) -> Location:
        return self.root / "_commits" / f"{commit_no}.json"

    def _count_commits(self) -> int:
        """Count commits by binary search to avoid listing them all. Relies on commit numbers having no gaps."""
        bound = 1
        while self._commit(bound - 1).exists():
            bound *= 2
        return bisect.bisect_left(
            range(bound - 1),
            True,
            bound // 2,
            key=lambda n: not self._commit(n).exists(),
        )


class _Partition(NamedTuple):
    """Metadata for one (month, bucket) partition folder."""

    month: str
    bucket: int
    version: str
    size: int


class StoredTable:
    """A snapshot of a partitioned `Store` table, as of when it was opened or last written through this instance."""

    def __init__(self, store: Store, table: Table):
        self.spark = store.root.spark
        self.location = store.root / table.name
        self._store, self._table = store, table
        self._schema: StructType | None = None
        self._buckets: dict[str, int] = {}
        self._parts: list[_Partition] = []
        if version := store.note(table.name):
            layout = json.loads((self.location / version / "_layout.json").read_text())
            self._schema = StructType.fromJson(layout["schema"])
            self._buckets = layout["buckets"]
            self._parts = [_Partition(*part) for part in layout["parts"]]

    def exists(self) -> bool:
        return self._schema is not None

    def folders(self) -> list[str]:
        """Return the active partition paths for external readers. Other bucket folders may be expired."""
        return [self._path(part) for part in self._parts]

    def read(self, months: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `months`."""
        selected_months = self._buckets if months is None else set(map(str, months))
        return self._scan(part for part in self._parts if part.month in selected_months)

    def read_source(self, source: str) -> DataFrame:
        """Read the rows of one source, scanning only its buckets."""
        key_df = self.spark.range(1, numPartitions=1).select(
            lit(source).alias("source")
        )
        return self.read_near(key_df).filter(col("source") == source)

    def read_near(self, keys: DataFrame, since: dt.date = dt.date.min) -> DataFrame:
        """Read the full partitions that `keys` map to. If `keys` has no `month_start`, use all months from `since`."""
        if self._table.monthly and "month_start" not in keys.columns:
            months = _typed_literal(
                [month for month in self._buckets if month >= str(since)], "array<date>"
            )
            keys = (
                keys.select("source")
                .distinct()
                .withColumn("month_start", explode(months))
            )
        touched = self._places_of(keys)
        return self._scan(part for part in self._parts if part[:2] in touched)

    def overwrite(self, df: DataFrame, reduce: Reducer | None = None) -> DataFrame:
        """Overwrite the whole table with `df`, applying `reduce` if given, and read it back."""
        self._schema = (
            reduce(df.select("*", *self._place({}))).drop(*PARTITION_COLUMNS)
            if reduce
            else df
        ).schema
        return self._rewrite(df, dropped=set(self._buckets), reduce=reduce)

    def replace_months(self, df: DataFrame, months: Iterable[dt.date]) -> DataFrame:
        """Overwrite the partitions for `months` with `df`, whose rows must all fall within those months."""
        return (
            self._rewrite(df, dropped=set(map(str, months)))
            if self.exists()
            else self.overwrite(df)
        )

    def replace(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Delete the stored rows that match `keys` on all of its columns, and insert `df`.

        Every row in `df` must itself match a key. A key with no new rows is simply deleted.
        """

        def replace_matching_rows(existing_df: DataFrame) -> DataFrame:
            salt_columns = ["source", *self._table.order]
            return skew_aware_join(
                existing_df, keys.distinct(), keys.columns, salt_columns, "left_anti"
            ).unionByName(df)

        return (
            self._amend(df, keys, replace_matching_rows)
            if self.exists()
            else self.overwrite(df)
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        reduce: Reducer | None = None,
    ) -> DataFrame:
        """Merge `df` into its partitions, using `combine` or `reduce` to resolve conflicts with existing rows."""

        def merge_with_existing(existing_df: DataFrame) -> DataFrame:
            return combine(existing_df.unionByName(df, allowMissingColumns=True))

        return (
            self._amend(df, df, merge_with_existing, reduce)
            if self.exists()
            else self.overwrite(combine(df), reduce)
        )

    def _amend(
        self,
        df: DataFrame,
        keys: DataFrame,
        settle: Callable[[DataFrame], DataFrame],
        reduce: Reducer | None = None,
    ) -> DataFrame:
        touched = self._places_of(keys)
        return (
            self._rewrite(df, touched=touched, settle=settle, reduce=reduce)
            if touched
            else self.read()
        )

    def _rewrite(
        self,
        incoming_df: DataFrame,
        dropped: Collection[str] = (),
        touched: Collection[tuple] = (),
        settle: Callable[[DataFrame], DataFrame] | None = None,
        reduce: Reducer | None = None,
    ) -> DataFrame:
        """Remove the `dropped` months and write `incoming_df`, or the result of `settle` on the `touched` partitions."""
        parts = [part for part in self._parts if part.month not in dropped]
        bucket_counts = {
            month: n for month, n in self._buckets.items() if month not in dropped
        }
        version = _new_version()
        target_size = settings.BYTES_PER_BUCKET.read(self.spark)
        with self._measured(incoming_df, target_size, keep=reduce is None) as sizes:
            touched_months = {month for month, _ in touched}
            for part in parts:
                sizes[part.month] += part.size * (part.month in touched_months)
            # Rebucket a month only once it has doubled in size, which caps the amortized cost at writing it twice.
            oversized_months = {
                month
                for month, size in sizes.items()
                if size > 2 * target_size * bucket_counts.get(month, 0)
            }
            bucket_counts |= {
                month: math.ceil(sizes[month] / target_size)
                for month in oversized_months
            }
            replaced_parts = {
                part
                for part in parts
                if part.month in oversized_months or part[:2] in touched
            }
            new_parts = self._write(
                settle(self._scan(sorted(replaced_parts))) if settle else incoming_df,
                bucket_counts,
                version,
                reduce,
            )

        self._parts = sorted({*parts, *new_parts} - replaced_parts)
        self._buckets = {
            part.month: bucket_counts.get(part.month, 1) for part in self._parts
        }
        layout = {
            "schema": self._schema.jsonValue(),
            "buckets": self._buckets,
            "parts": self._parts,
        }
        (self.location / version / "_layout.json").create_text(json.dumps(layout))
        self._store.set_note(self._table.name, version)
        return self.read()

    @contextmanager
    def _measured(
        self, df: DataFrame, bucket_size: int, keep: bool
    ) -> Iterator[Counter]:
        """Yield the estimated output bytes per month. Counting is skipped if the input fits in one bucket."""
        if estimate_input_bytes(df) <= bucket_size:
            yield Counter()
            return
        with cached(df) if keep else nullcontext():
            counts = _with_month_string(df.groupBy(self._month()).count()).collect()
            yield Counter(
                {month: n * len(df.columns) * _BYTES_PER_VALUE for month, n in counts}
            )

    def _write(
        self,
        df: DataFrame,
        bucket_counts: Mapping[str, int],
        version: str,
        reduce: Reducer | None,
    ) -> list[_Partition]:
        sort_keys = (*PARTITION_COLUMNS, "source", *self._table.order)
        if reduce:
            # Range partitioning co-locates equal keys while still splitting a skewed source across tasks.
            range_partitioned_df = df.select(
                "*", *self._place(bucket_counts)
            ).repartitionByRange(estimate_num_partitions(df), *sort_keys)
            output_df = reduce(range_partitioned_df).select(
                *self._schema.names, *PARTITION_COLUMNS
            )
        else:
            # Adaptive query execution splits a skewed source across tasks.
            output_df = df.select(
                *self._schema.names, *self._place(bucket_counts)
            ).hint("rebalance", *PARTITION_COLUMNS)
        output_df.sortWithinPartitions(*sort_keys).write.partitionBy(
            *PARTITION_COLUMNS
        ).parquet((self.location / version).path)
        sizes = Counter()
        for path, size in (self.location / version).file_sizes().items():
            if path.endswith(".parquet"):
                month, bucket = (
                    folder.partition("=")[2] for folder in path.split("/")[-3:-1]
                )
                sizes[month, int(bucket)] += size
        return [
            _Partition(month, bucket, version, size)
            for (month, bucket), size in sizes.items()
        ]

    def _scan(self, parts: Iterable[_Partition]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"No table has been written to {self.location.path}"
            )
        return self.spark.read.schema(self._schema).parquet(*map(self._path, parts))

    def _path(self, part: _Partition) -> str:
        return (
            self.location
            / part.version
            / f"month={part.month}"
            / f"{BUCKET}={part.bucket}"
        ).path

    def _places_of(self, df: DataFrame) -> set[tuple]:
        """Collect the distinct (month, bucket) pairs in `df`. The result is bounded by partition count, not row count."""
        return set(
            map(
                tuple,
                _with_month_string(
                    df.select(*self._place(self._buckets)).distinct()
                ).collect(),
            )
        )

    def _place(self, bucket_counts: Mapping[str, int]) -> tuple[Column, Column]:
        multi_bucket_counts = {month: n for month, n in bucket_counts.items() if n > 1}
        months = _typed_literal(
            list(multi_bucket_counts),
            "array<date>" if self._table.monthly else "array<string>",
        )
        counts_by_month = map_from_arrays(
            months, _typed_literal(list(multi_bucket_counts.values()), "array<int>")
        )
        n_buckets = coalesce(try_element_at(counts_by_month, self._month()), lit(1))
        return self._month(), source_bucket(n_buckets if multi_bucket_counts else 1)

    def _month(self) -> Column:
        return (col("month_start") if self._table.monthly else lit(_ALL_MONTHS)).alias(
            "month"
        )


def _with_month_string(df: DataFrame) -> DataFrame:
    """Cast `month` to the string used in partition paths. Date formatting is slow, so apply this after aggregating."""
    return df.withColumn("month", col("month").cast("string"))


def _new_version() -> str:
    return f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _typed_literal(value: Any, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
