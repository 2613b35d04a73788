"""Tests of partial overwrites and interrupted writes on stored tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from ratemill import workspace
from ratemill.folders import Location
from ratemill.operators.components import connected_components
from ratemill.settings import BYTES_PER_BUCKET
from ratemill.sources.store import Store, Table
from ratemill.workspace import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    stage,
    temporary_staging,
)
from tests.support import day, collect_sorted_rows

TABLE = Table("numbers", order=("n",))
OTHER = Table("others")
MAY, JUNE = day("2026-05-01"), day("2026-06-01")
ROWS = [("a", MAY, 1), ("a", MAY, 2), ("a", JUNE, 3), ("b", MAY, 4), ("c/d", MAY, 5)]


@pytest.fixture(params=[1 << 30, 3], ids=["one_bucket", "many_buckets"])
def store(spark, tmp_path, request) -> Store:
    store = open_store_with_bucket_size(request.param, spark, tmp_path)
    store[TABLE].overwrite(numbers(store, ROWS))
    return store


def open_store_with_bucket_size(n_bytes: int, spark, store_dir) -> Store:
    session = spark.newSession()
    session.conf.set(BYTES_PER_BUCKET.key, n_bytes)
    return Store.open(session, store_dir)


def numbers(store: Store, rows: list[tuple]):
    return store.root.spark.createDataFrame(
        rows, "source string, month_start date, n int"
    )


def keys(store: Store, *source_months: tuple):
    return numbers(store, [(*key, 0) for key in source_months]).drop("n")


def list_month_files(store: Store, month) -> set[Path]:
    return set(store[TABLE].read([month]).inputFiles())


def test_replace_affects_only_the_given_source_month(store):
    june_files = list_month_files(store, JUNE)
    stored_df = store[TABLE].replace(
        numbers(store, [("a", MAY, 9)]), keys(store, ("a", MAY))
    )
    assert collect_sorted_rows(stored_df) == [("a", MAY, 9), *ROWS[2:]]
    assert list_month_files(store, JUNE) == june_files


def test_replace_deletes_source_month_without_new_rows(store):
    assert collect_sorted_rows(
        store[TABLE].replace(numbers(store, []), keys(store, ("a", JUNE)))
    ) == [*ROWS[:2], *ROWS[3:]]


def test_replace_months_overwrites_the_month_for_all_sources(store):
    stored_df = store[TABLE].replace_months(numbers(store, [("z", MAY, 9)]), [MAY])
    assert collect_sorted_rows(stored_df) == [("a", JUNE, 3), ("z", MAY, 9)]


def test_read_source_uses_stored_bucket_layout(spark, store):
    assert (
        collect_sorted_rows(
            Store.open(spark, store.root.path)[TABLE].read_source("c/d")
        )
        == ROWS[-1:]
    )


def test_transaction_commits_all_tables_atomically(store):
    def write_both_tables(txn: Store) -> None:
        txn[TABLE].merge(numbers(store, new_rows), lambda df: df)
        txn[OTHER].overwrite(txn[TABLE].read())
        assert (
            collect_sorted_rows(store[TABLE].read()) == ROWS
            and not store[OTHER].exists()
        )

    new_rows = [(source, MAY, 9) for source in ("a", "b", "c/d")]
    with pytest.raises(KeyboardInterrupt), store.transaction() as aborted_txn:
        write_both_tables(aborted_txn)
        raise KeyboardInterrupt
    with store.transaction() as committed_txn:
        write_both_tables(committed_txn)
    assert (
        collect_sorted_rows(store[TABLE].read())
        == collect_sorted_rows(store[OTHER].read())
        == sorted(ROWS + new_rows)
    )


def test_failed_overwrite_preserves_existing_table(store):
    failing_df = numbers(store, ROWS).withColumn(
        "n", when(col("n") < 5, 0).otherwise(raise_error("stopped"))
    )
    store.save("plain", numbers(store, ROWS))
    for write in (store[TABLE].overwrite, lambda df: store.save("plain", df)):
        with pytest.raises(PySparkException, match="stopped"):
            write(failing_df)
    assert (
        collect_sorted_rows(store[TABLE].read())
        == collect_sorted_rows(store.load("plain"))
        == ROWS
    )


def test_bucket_count_scales_with_month_size_and_small_merge_rewrites_one_bucket_once(
    spark, tmp_path
):
    store = open_store_with_bucket_size(4000, spark, tmp_path)
    store[TABLE].overwrite(numbers(store, []))
    store[TABLE].merge(
        numbers(store, [*ROWS, *((f"s{n}", MAY, n) for n in range(2000))]),
        lambda df: df,
    )
    dirs_before = set(store[TABLE].folders())
    files_before = set(tmp_path.rglob("*.parquet"))
    assert (
        len(list_month_files(store, MAY)) > 4
        and len(list_month_files(store, JUNE)) == 1
    )

    assert (
        store[TABLE].merge(numbers(store, [("s7", MAY, -1)]), lambda df: df).count()
        == 2006
    )
    (rewritten_dir,) = set(store[TABLE].folders()) - dirs_before
    assert {
        file.parent for file in set(tmp_path.rglob("*.parquet")) - files_before
    } == {Path(rewritten_dir)}


def test_connected_components_keeps_only_final_staged_table(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    staging_dir = Location(session, str(tmp_path))
    original_shared_folder = workspace.shared_folder
    monkeypatch.setattr(
        workspace,
        "shared_folder",
        lambda caller_session: (
            staging_dir
            if caller_session is session
            else original_shared_folder(caller_session)
        ),
    )
    roots_df = connected_components(
        session.range(12).selectExpr("id", "id + 1 AS next")
    )
    assert (
        set(collect_sorted_rows(roots_df, "root")) == {(0,)}
        and len(list(tmp_path.glob("*/stage-*"))) == 1
    )


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    file, *_ = stage(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_temporary_staging_deletes_only_files_staged_in_its_scope(spark):
    def create_staged_file() -> Location:
        return Location(spark, stage(spark.range(3)).inputFiles()[0])

    earlier_file = create_staged_file()
    with temporary_staging():
        temp_files = [
            create_staged_file(),
            *run_concurrently(spark, create_staged_file),
        ]
        assert all(file.exists() for file in temp_files)
    later_file = create_staged_file()
    assert [file.exists() for file in (earlier_file, *temp_files, later_file)] == [
        True,
        False,
        False,
        True,
    ]
