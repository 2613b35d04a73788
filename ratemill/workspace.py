"""Utilities for staging intermediate results and running Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ratemill.folders import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_staged_locations: ContextVar[list[Location]] = ContextVar("staged_here")
_location_by_df: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> Location:
    """Return the directory shared by all executors, as set by `spark.checkpoint.dir`.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratemill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def new_staging_path(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path in the shared directory. All paths of one application have a common parent."""
    return (
        shared_folder(spark)
        / f"ratemill-{spark.sparkContext.applicationId}"
        / f"{purpose}-{uuid.uuid4().hex}"
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics. Use it for results that later steps read more than once.
    """
    location = new_staging_path(rows.sparkSession, "stage")
    rows.write.mode("errorifexists").parquet(location.path)
    _staged_locations.get([]).append(location)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(location.path)
    _location_by_df[staged_df] = location
    return staged_df


def restage(
    staged_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stage the next iteration of a loop and delete the files of `staged_df`, which must come from `stage`."""
    result_df = stage(transform(staged_df))
    _delete_staged(_location_by_df.pop(staged_df))
    return result_df


def _delete_staged(location: Location) -> None:
    file_system, path = location.resolve()
    file_system.delete(path, True)


@contextmanager
def temporary_staging() -> Iterator[None]:
    """On exit, delete the directories that `stage` created in this context. Results must be stored elsewhere."""
    token = _staged_locations.set(locations := [])
    try:
        yield
    finally:
        _staged_locations.reset(token)
        for location in locations:
            _delete_staged(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that small jobs can use the cores a large one leaves idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
