"""Read and write XLSX workbooks, each in whichever task its rows reach, and never a whole sheet at once."""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char,
    concat,
    concat_ws,
    floor,
    format_string,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ratemill.folders import Location
from ratemill.operators.skew import repartition_by_keys, skew_aware_join
from ratemill.sources import xlsx
from ratemill.sources.files import replacing
from ratemill.workspace import stage

LINES_PER_BATCH = 2048

# For each of the three letters of a column's name: the first position that has it, and what it is worth.
_COLUMN_LETTERS = ((702, 676), (26, 26), (0, 1))

# The characters that XML cannot hold, or would not give back as they are.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B-\x1F\uFFFE\uFFFF]"

_LINE_SCHEMA = pa.schema(
    {
        "line_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "kinds": pa.list_(pa.string()),
        "error": pa.string(),
    }
)
_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "n_lines": pa.int32(),
        "first_text": pa.string(),
        "last_text": pa.string(),
        "file_name": pa.string(),
        "error": pa.string(),
    }
)


def read_first_sheets(files: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The lines of the first sheet in each file's `content`, and the `error` of each file that is no whole workbook.

    Both keep the files' other columns, of which `key` identifies a file. A line has a `line_no` from 1, and
    `cells` and their `kinds` as `xlsx.read_sheet` gives them. A file with an error gives no lines at all.
    """
    kept = files.drop("content")

    def lines_in(contents: pa.Array) -> Iterator[tuple]:
        for file_no, content in enumerate(contents):
            try:
                yield from (
                    (file_no, *line, None)
                    for line in xlsx.read_sheet(content.as_py() or b"")
                )
            except Exception as error:
                # A damaged download can fail in the zip, deflate or XML layer. None may stop the other files.
                yield file_no, None, None, None, f"{type(error).__name__}: {error}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = lines_in(batch["content"])
            others = batch.drop_columns("content")
            while some := list(islice(lines, LINES_PER_BATCH)):
                file_nos, *fields = zip(*some)
                columns = [
                    *others.take(list(file_nos)).columns,
                    *map(pa.array, fields, _LINE_SCHEMA.types),
                ]
                yield pa.record_batch(
                    columns, [*others.column_names, *_LINE_SCHEMA.names]
                )

    lines = stage(
        files.mapInArrow(
            read, StructType([*kept.schema, *from_arrow_schema(_LINE_SCHEMA)])
        )
    )
    errors = stage(
        lines.filter("error IS NOT NULL").select(*kept.columns, "error").distinct()
    )
    return (
        skew_aware_join(
            lines, errors.select(key), [key], ["line_no"], "left_anti"
        ).drop("error"),
        errors,
    )


def write_workbooks(lines: DataFrame, folder: Location, max_lines: float) -> DataFrame:
    """Write one workbook per `file_name`, when the returned receipts are computed.

    A line has a `source`, a `sheet_name`, a `sheet_order`, a `line_no`, and as its cells an array of `texts` followed
    by one of `numbers`. Lines stream from the shuffle into their file, so no workbook is ever held in memory. Each
    sheet's receipt counts the lines under the header, and quotes the first and last one.

    A sheet is never cut short. If one goes beyond `max_lines`, its file is left as it was, and gets a single
    receipt with an `error`.
    """
    folder.make_folder()
    folder_uri = folder.uri()

    def write_file(file_name: str, runs: Iterable[pa.RecordBatch]) -> list[dict]:
        receipts = []

        def rows(sheet: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
            receipt = {"sheet_no": len(receipts) + 1, "n_lines": 0}
            receipts.append(receipt)
            for run in sheet:
                receipt |= {
                    name: run[name][0].as_py()
                    for name in ("source", "sheet_name", "file_name")
                }
                if run["line_no"][-1].as_py() > max_lines:
                    raise OverflowError(f"The sheet has more than {max_lines} lines")
                texts = run["text"].filter(pc.greater(run["line_no"], 1))
                if len(texts):
                    receipt.setdefault("first_text", texts[0].as_py())
                    receipt |= {
                        "last_text": texts[-1].as_py(),
                        "n_lines": receipt["n_lines"] + len(texts),
                    }
                yield b"".join(run["xml"].to_numpy(zero_copy_only=False))

        sheets = groupby(runs, lambda run: run["sheet_name"][0].as_py())
        try:
            with replacing(folder_uri, file_name) as stream:
                xlsx.write_workbook(
                    stream, ((name, rows(sheet)) for name, sheet in sheets)
                )
        except OverflowError as error:
            return [receipts[-1] | {"error": str(error)}]
        return receipts

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, runs in groupby(
            _split_batches_by_sheet(batches), lambda run: run["file_name"][0].as_py()
        ):
            yield pa.RecordBatch.from_pylist(
                write_file(file_name, runs), _WRITE_RESULT_SCHEMA
            )

    ordered = repartition_by_keys(lines, "file_name").sortWithinPartitions(
        "file_name", "sheet_order", "line_no"
    )
    rendered = ordered.select(
        "file_name",
        "source",
        "sheet_name",
        "line_no",
        get("texts", 0).alias("text"),
        _build_row_xml(),
    )
    return rendered.mapInArrow(write, from_arrow_schema(_WRITE_RESULT_SCHEMA))


def _split_batches_by_sheet(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Cut batches where a new sheet begins."""
    for batch in batches:
        changes = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file_name", "sheet_name")
            )
        )
        for first, stop in pairwise([0, *np.flatnonzero(changes) + 1, len(batch)]):
            yield batch[first:stop]


def _build_row_xml() -> Column:
    """A line as the `row` element of a worksheet. Null cells are left out."""

    def address(position: Column) -> Column:
        letters = (
            when(
                position >= first,
                char(ord("A") + floor((position - first) / worth) % 26),
            )
            for first, worth in _COLUMN_LETTERS
        )
        return concat_ws("", lit('<c r="'), *letters, "line_no")

    def text_cell(text: Column, position: Column) -> Column:
        opening = lit('" t="inlineStr"><is><t xml:space="preserve">')
        return concat(
            address(position), opening, _escape_xml_text(text), lit("</t></is></c>")
        )

    def number_cell(number: Column, position: Column) -> Column:
        return concat(
            address(position + size("texts")),
            lit('"><v>'),
            number.cast("string"),
            lit("</v></c>"),
        )

    cells = transform("texts", text_cell), transform("numbers", number_cell)
    row = concat_ws("", lit('<row r="'), "line_no", lit('">'), *cells, lit("</row>"))
    return row.cast("binary").alias("xml")


def _escape_xml_text(text: Column) -> Column:
    """Characters that XML cannot hold are spelled `_xHHHH_`, as is an underscore that would look like that."""

    def spelled(character: Column) -> Column:
        code = F.ascii(character)
        entity = when(character.isin("&", "<", ">"), format_string("&#%d;", code))
        return entity.when(
            character.rlike(_INVALID_XML_CHARS), format_string("_x%04X_", code)
        ).otherwise(character)

    characters = regexp_extract_all(
        regexp_replace(text, r"_(?=x\p{XDigit}{4})", "_x005F_"), lit("(?s)."), 0
    )
    return when(
        text.rlike(f"[&<>_{_INVALID_XML_CHARS}]"),
        array_join(transform(characters, spelled), ""),
    ).otherwise(text)
