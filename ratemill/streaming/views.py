"""Shared streaming components: file stream ingestion, landing table replay and exactly-once logs."""

import math
from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from ratemill.sources.landing import LandingZone, read_stream
from ratemill.sources.store import Store
from ratemill.workspace import temporary_staging

REPLAY_BATCHES = 3


class LiveView(ABC):
    """A materialized view in `output_dir` that is updated incrementally from one landing table.

    Source specs are reloaded from `input_dir` for each batch.
    """

    landed_table: ClassVar[str]

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.landing = LandingZone(spark, input_dir)
        self.store = Store.open(spark, output_dir)
        self._name = f"_streams/{type(self).__name__}"

    def wanted(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns the view needs. Filters and projections here are pushed down to the scan."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, store: Store) -> None:
        """Merge one batch into the tables of `store`. Each batch is applied atomically and exactly once."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored result."""

    def follow(
        self,
        source_dir: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
        slices: int = 1,
    ) -> StreamingQuery:
        """Start a streaming query that ingests the new Parquet files in `source_dir`.

        The query runs every `trigger_interval` if one is given, and otherwise stops after the available files.
        A view must always use the same source directory. The stream reads whole files, so to get smaller
        batches from large files, each micro-batch can be split into several `slices`.
        """
        stream_df = self.wanted(
            read_stream(self.spark, str(source_dir), self.landed_table, files_per_batch)
        )
        writer = stream_df.writeStream.foreachBatch(
            partial(self._absorb_once, slices=slices)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", (self.store.root / self._name).path
        ).start()

    def catch_up(self, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Stream the landing table's unprocessed files in several batches and return the result."""
        landing_df = self.landing.read(self.landed_table)
        n_files = max(len(landing_df.inputFiles()), 1)
        # Use a glob pattern so that the path can be either a directory or a single file.
        path_glob = self.landing.path(self.landed_table).removesuffix("t") + "[t]"
        self.follow(
            path_glob, math.ceil(n_files / batches), slices=math.ceil(batches / n_files)
        ).awaitTermination()
        if not self.store.note(self._name):
            self._absorb_once(self.wanted(landing_df.limit(0)), batch_id=-1, slices=1)
        return self.read()

    def _absorb_once(self, batch_df: DataFrame, batch_id: int, slices: int) -> None:
        """Apply a micro-batch, skipping committed slices because Spark replays the last batch after a restart."""
        last_batch_id, n_committed, n_slices = self.store.note(
            self._name, (None, 0, slices)
        )
        if last_batch_id != batch_id:
            n_committed, n_slices = 0, slices
        for slice_index in range(n_committed, n_slices):
            with temporary_staging(), self.store.transaction() as txn:
                self.absorb(
                    batch_df.filter(
                        pmod(xxhash64("fetched_at"), n_slices) == slice_index
                    ),
                    txn,
                )
                txn.set_note(self._name, (batch_id, slice_index + 1, n_slices))


class PayloadLog:
    """An append-only table in which each payload appears in only one batch, even if it is redelivered.

    Each batch is written to its own partition, and the store's metadata tracks the number of committed batches.
    """

    def __init__(self, store: Store, name: str, schema: str):
        self._store = store
        self._name = name
        self._schema = schema
        self._location = store.root / name

    def read(self) -> DataFrame:
        log_df = self._location.spark.read.schema(
            f"{self._schema}, batch_no bigint"
        ).parquet(self._location.path)
        return log_df.filter(col("batch_no") < self._store.note(self._name, 0)).drop(
            "batch_no"
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append and return the rows of payloads that are not yet in the log. `df` is evaluated twice."""
        self._location.make_folder()
        log_df = self.read()
        batch_no = self._store.note(self._name, 0)
        # Duplicates of a payload share a fetch time, so only files that overlap the batch's time range are read.
        min_time, max_time = df.agg(
            F.min("fetched_at").cast("string"), F.max("fetched_at").cast("string")
        ).first()
        in_time_range = col("fetched_at").between(
            *(lit(bound).cast("timestamp_ntz") for bound in (min_time, max_time))
        )
        existing_ids_df = log_df.filter(in_time_range).select("payload_id")
        path = (self._location / f"batch_no={batch_no}").path
        df.join(existing_ids_df, "payload_id", "left_anti").select(
            log_df.columns
        ).distinct().write.parquet(path, "overwrite")
        self._store.set_note(self._name, batch_no + 1)
        return self._location.spark.read.schema(self._schema).parquet(path)
