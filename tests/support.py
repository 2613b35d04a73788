"""Test helpers for building small landing tables and comparing actual and expected results."""

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ratemill.sources.landing import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}

day = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


def parametrize_jobs(*job_names: str):
    """Parametrize a test to run on the `result` of each given job, in every scenario."""
    return pytest.mark.parametrize("job_name", job_names)


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    fields = (field.split() for field in SCHEMAS[table].split(","))
    schema = pa.schema({name: ARROW_TYPES[data_type] for name, data_type in fields})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_landing_tables(landing_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all landing tables to a directory as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(landing_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(landing_dir)


def read_landing_rows(landing_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{landing_dir}/{table}.parquet").to_pylist()


def spec(source: str, shape: str = "json_rate", **changes) -> dict:
    formats = {
        "date_format": "dd.MM.yyyy",
        "request_format": "yyyy-MM-dd",
        "decimal_style": "comma",
    }
    return {
        "source": source,
        "shape": shape,
        "pad_days": 0,
        "fill": "none",
        **formats,
        **changes,
    }


def payload(
    payload_id: int,
    source: str,
    requested_date: str,
    body: str | bytes | None,
    **changes,
) -> dict:
    """Build a payload row for a successful fetch. `fetched_at` increases with the ID unless overridden in `changes`."""
    return {
        "payload_id": payload_id,
        "source": source,
        "payload_date": day(requested_date),
        "page_no": 1,
        "status": 200,
        "fetched_at": parse_timestamp("2026-12-01") + dt.timedelta(seconds=payload_id),
        "body": body.encode() if isinstance(body, str) else body,
        **changes,
    }


def quote(
    quote_id: int,
    source: str,
    rate_date: str | dt.date,
    rate: str | float | None,
    **changes,
) -> dict:
    """Build a USD quote row. `fetched_at` increases with the ID unless overridden in `changes`."""
    return {
        "quote_id": quote_id,
        "source": source,
        "currency": "USD",
        "rate_date": day(str(rate_date)),
        "rate_text": None if rate is None else str(rate),
        "fetched_at": parse_timestamp("2026-12-01") + dt.timedelta(seconds=quote_id),
        **changes,
    }


def run_sql(landing_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against views of the landing tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{landing_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_exact_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order. Doubles use a tolerance because summation order affects rounding."""
    actual_rows = collect_sorted_rows(actual)
    is_table = isinstance(expected, DataFrame | pa.Table)
    expected_rows = (
        collect_sorted_rows(expected)
        if is_table
        else sorted(map(tuple, expected), key=_exact_sort_key)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ):
            pytest.fail(
                f"Found {actual_row} in {len(actual_rows)} rows, wanted {expected_row} in {len(expected_rows)}"
            )
    assert len(actual_rows) == len(expected_rows)


def _exact_sort_key(row: Sequence) -> list:
    """Build a sort key from the columns before the first double."""
    key = []
    for value in row:
        if isinstance(value, float):
            break
        key.append((value is None, value))
    return key


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
