"""Detect licences by matching digests of canonicalized text.

Canonicalization ignores case, punctuation, whitespace, line wrapping, list and comment markers, copyright lines
and spelling variants. Everything else must match exactly, so a modified licence never matches the original.
Each document is looked up in full, by paragraph and by line, which also detects notices and file headers in
documents that are not licences themselves.
"""

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
)

from ratemill.llm.batches import map_texts
from ratemill.llm.licence_texts import (
    END_OF_TERMS,
    EQUIVALENT_WORDS,
    LICENCE_FILES,
    LICENCE_NAMES,
    NOTICE_SUBJECTS,
    NOTICE_VERBS,
    LICENCE_TEXTS,
)
from ratemill.llm.steps import store
from ratemill.operators.skew import skew_aware_join

_COPYRIGHT_LINE_PATTERN = re.compile(
    r"\W*?(?:©|copyright:? *(?:©|\(c\)|[\[<{]|\d{4})|\(c\) *\d{4})"
)
_LIST_MARKER_PATTERN = re.compile(r"\W*(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s")
_WORD_PATTERN = re.compile(r"[^\W_]+")

_SEGMENTS_TYPE = pa.list_(
    pa.struct(
        [("first_line", pa.int32()), ("n_lines", pa.int32()), ("digest", pa.binary())]
    )
)


def scan_licences(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match each `text` against a `catalogue` of (`licence`, `text`) rows, by default `build_licence_catalogue`.

    Returns one row per document: `doc_id`, `digest` (SHA-256 of the canonical text), `is_licence` (whether the full
    text matches), sorted `licences`, and `matches` (structs of zero-based `first_line`, `n_lines` and `licence`).

    Null, empty and copyright-only texts never match. Catalogue rows with such a text or a null `licence` are ignored.
    A text shared by several licences matches all of them. Rows are deduplicated by `doc_id` (including null) and
    canonical text. Other columns are dropped.
    """
    catalogue = (
        build_licence_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    lookup = (
        _with_segments(catalogue, "licence")
        .select("licence", col("units")[0].digest.alias("digest"))
        .dropna()
    )
    lookup = lookup.filter(col("digest") != lit(_digest([])))
    lookup = store(lookup.groupBy("digest").agg(collect_set("licence").alias("names")))

    segments = _with_segments(documents, "doc_id").withColumn(
        "whole", col("units")[0].digest
    )
    segments = segments.select("doc_id", "whole", posexplode("units")).select(
        "doc_id", "whole", "pos", "col.*"
    )
    joined = skew_aware_join(segments, lookup, ["digest"], ["doc_id"], "left").filter(
        "pos = 0 OR names IS NOT NULL"
    )
    matches = transform(
        "names", lambda name: struct("first_line", "n_lines", name.alias("licence"))
    )
    summary = joined.groupBy("doc_id", "whole").agg(
        expr("max(pos = 0 AND names IS NOT NULL)").alias("is_licence"),
        sort_array(array_distinct(flatten(collect_set(matches)))).alias("matches"),
    )
    licences = sort_array(array_distinct("matches.licence")).alias("licences")
    return summary.select(
        "doc_id",
        lower(F.hex("whole")).alias("digest"),
        "is_licence",
        licences,
        "matches",
    )


def build_licence_catalogue(spark: SparkSession) -> DataFrame:
    """Build a catalogue of common licence texts, with and without titles, and their one-line notices.

    The AGPL and Creative Commons 4.0 licences are included as notices only.
    """
    licence_texts = [*LICENCE_TEXTS.items(), *_load_licence_files()]
    rows = list(licence_texts)
    for licence, aliases in LICENCE_NAMES.items():
        titles = list(
            map(" ".join, product(["", "the"], [licence, *aliases], ["", "License"]))
        )
        notices = product(NOTICE_SUBJECTS, NOTICE_VERBS, ["under"], titles)
        rows += [
            (licence, f"SPDX-License-Identifier: {licence}"),
            *((licence, " ".join(words)) for words in notices),
        ]
        for text in (text for spdx_id, text in licence_texts if spdx_id == licence):
            rows += [
                (licence, f"{title}{tag}\n{text}")
                for title in titles
                for tag in ("", f" ({licence})")
            ]
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["licence", "text"]))


def canonicalize_line(line: str) -> str:
    """Reduce a line to the letters and digits used for matching. Concatenating the results gives the canonical text."""
    line = unicodedata.normalize("NFKC", line).lower()
    if _COPYRIGHT_LINE_PATTERN.match(line):
        return ""
    marker = _LIST_MARKER_PATTERN.match(line)
    words = _WORD_PATTERN.findall(
        line[marker.end() if marker else 0 :].replace("&", " and ")
    )
    return "".join(map(EQUIVALENT_WORDS.get, words, words))


def _load_licence_files() -> Iterator[tuple[str, str]]:
    """Yield (licence, text) for each bundled licence file, with and without its appendix."""
    for licence, filename in LICENCE_FILES.items():
        text = (files(__package__) / "licence_files" / filename).read_text(
            encoding="utf-8"
        )
        terms, end_marker, _ = text.partition(END_OF_TERMS)
        yield from (
            (licence, variant)
            for variant in dict.fromkeys([text, terms + end_marker, terms])
        )


def _with_segments(texts: DataFrame, key_col: str) -> DataFrame:
    def hash_segments(batch: pa.Array) -> pa.Array:
        raw_texts = batch.cast(pa.binary()).to_pylist()
        return pa.array(
            [list(_iter_segments(text.decode(errors="replace"))) for text in raw_texts],
            _SEGMENTS_TYPE,
        )

    segments = map_texts(
        "text", hash_segments, "array<struct<first_line:int,n_lines:int,digest:binary>>"
    )
    return texts.select(key_col, segments.alias("units"))


def _iter_segments(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield (first_line, n_lines, digest) for each distinct span: the full text first, then paragraphs and lines."""
    lines = text.split("\n")
    canonical_lines = [canonicalize_line(line) for line in lines]
    for i in range(1, len(lines)):
        if canonical_lines[i] == "allrightsreserved" and _COPYRIGHT_LINE_PATTERN.match(
            lines[i - 1].lower()
        ):
            canonical_lines[i] = ""
    breaks = [
        -1,
        *(i for i, line in enumerate(lines) if not line or line.isspace()),
        len(lines),
    ]
    paragraph_spans = [
        (before + 1, after)
        for before, after in zip(breaks, breaks[1:])
        if after > before + 1
    ]
    line_spans = [
        (i, i + 1) for i, canonical_line in enumerate(canonical_lines) if canonical_line
    ]
    for start, stop in dict.fromkeys([(0, len(lines)), *paragraph_spans, *line_spans]):
        yield start, stop - start, _digest(canonical_lines[start:stop])


def _digest(canonical_lines: list[str]) -> bytes:
    return hashlib.sha256("".join(canonical_lines).encode()).digest()
