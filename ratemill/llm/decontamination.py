"""Find passages of benchmark questions and answers in documents, with an Aho-Corasick automaton.

Documents and items are normalised the same way: A-Z are lowercased, and a word is a run of digits, a-z and non-ASCII
characters. Every n-gram of `window` words in an item is a pattern, and one pass over a text finds all matches.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ratemill.llm.batches import (
    LazyBroadcast,
    to_list_array,
    compute_group_offsets,
    map_texts,
    get_bytes_and_offsets,
)
from ratemill.llm.steps import join_skewed, store

# An automaton uses up to 500 bytes of memory in each Python worker per byte of benchmark text.
AUTOMATON_BYTES = 1 << 20

_SPACE_BYTE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE_BYTE for byte in range(256)
).lower()

_SPANS_SCHEMA = (
    "array<struct<start:bigint,stop:bigint,first_word:bigint,stop_word:bigint>>"
)
_MATCHES_SCHEMA = f"struct<n_words:bigint,spans:{_SPANS_SCHEMA},item_ids:array<string>>"


def find_benchmark_passages(
    documents: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each row of `documents` with the overlap between its `text` and the `fields` of the benchmark `items`.

    - `spans`: the maximal word ranges covered by matching n-grams of `window` words. `text[start:stop]` is the
      passage in the original text; `first_word` and `stop_word` are the corresponding word offsets.
    - `n_words` and `n_hit`: the number of words in the text and in the spans, respectively.
    - `item_ids`: the sorted, distinct `item_id`s, as strings, of the items with a matching n-gram.

    A field shorter than `window` words is a single pattern; a null field or one without words yields none. Items
    with the same id are treated as one, and a null id as the empty string. A null text has no words. Texts are never
    truncated, duplicate rows are preserved, and existing columns with the four output names are overwritten.

    A benchmark larger than `automaton_bytes` is sharded across several automata, and their matches are merged.
    """
    texts = explode(array(*(col(field).cast("string") for field in fields)))
    items = items.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        texts.alias("text"),
    )
    items = items.filter(col("text").isNotNull())
    n_shards = (
        items.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // automaton_bytes + 1

    def scan_shard(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_shards) == shard
        ).distinct()
        matcher = LazyBroadcast(
            documents.sparkSession,
            _Matcher,
            [tuple(item) for item in shard_items.collect()],
            window,
        )
        return map_texts(
            "row.text", lambda chunk: matcher.get().scan(chunk), _MATCHES_SCHEMA
        ).alias("found")

    rows = documents.select(struct("*").alias("row"))
    rows = (
        rows.select("row", scan_shard(0))
        if n_shards == 1
        else _scan_and_merge(rows, map(scan_shard, range(n_shards)))
    )
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.stop_word - span.first_word,
    )
    row = (
        col("row").withField("n_words", col("found.n_words")).withField("n_hit", n_hit)
    )
    row = row.withField("spans", col("found.spans")).withField(
        "item_ids", col("found.item_ids")
    )
    return rows.select(row.alias("row")).select("row.*")


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows with no `find_benchmark_passages` match, unchanged. Null and empty texts are kept."""
    rows = documents.select(struct("*").alias("document"), "text")
    return (
        find_benchmark_passages(rows, items, **options)
        .filter("n_hit = 0")
        .select("document.*")
    )


def _scan_and_merge(rows: DataFrame, scans: map) -> DataFrame:
    rows = rows.withColumn("digest", sha2(coalesce("row.text", lit("")), 256))
    shard_matches = reduce(
        DataFrame.union,
        (store(rows.select("digest", scan).distinct()) for scan in scans),
    )
    merged_matches = struct(
        F.max("found.n_words").alias("n_words"),
        _merge_spans(sort_array(flatten(collect_list("found.spans")))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("found.item_ids")))).alias(
            "item_ids"
        ),
    )
    return join_skewed(
        rows,
        shard_matches.groupBy("digest").agg(merged_matches.alias("found")),
        "digest",
    )


def _merge_spans(sorted_spans: Column) -> Column:
    def merge_or_append(spans: Column, span: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        extended = last.withField("stop", greatest(last.stop, span.stop))
        extended = extended.withField(
            "stop_word", greatest(last.stop_word, span.stop_word)
        )
        merged = array_append(F.slice(spans, 1, size(spans) - 1), extended)
        return when(span.first_word <= last.stop_word, merged).otherwise(
            array_append(spans, span)
        )

    return aggregate(sorted_spans, array().cast(_SPANS_SCHEMA), merge_or_append)


class _Matcher:
    """Aho-Corasick matcher over UTF-8 bytes, with every word delimited by a single space on each side."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        ids_by_pattern: dict[bytes, set[str]] = {}
        for item_id, text in items:
            words = text.encode().translate(_NORMALIZATION_TABLE).split()
            for start in range(max(len(words) - window + 1, bool(words))):
                ids_by_pattern.setdefault(
                    b" ".join(words[start : start + window]), set()
                ).add(item_id)
        self._owners = list(ids_by_pattern.values())
        self._lengths = np.array(
            [pattern.count(b" ") + 1 for pattern in ids_by_pattern], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(f" {pattern.decode('latin-1')} ", pattern_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = get_bytes_and_offsets(texts)
        data = np.insert(data, offsets, _SPACE_BYTE)
        offsets = offsets + np.arange(len(offsets))
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        keep_mask = normalized != _SPACE_BYTE
        byte_starts, byte_stops = (
            (np.flatnonzero(keep_mask[1:] != keep_mask[:-1]) + 1).reshape(-1, 2).T
        )
        keep_mask[0] = keep_mask[byte_stops] = True
        word_offsets = np.searchsorted(byte_starts, offsets)

        match_ends, pattern_ids = self._occurrences(normalized[keep_mask].tobytes())
        stops = np.searchsorted(np.cumsum(byte_stops - byte_starts + 1), match_ends) + 1
        starts, text_idx = (
            stops - self._lengths[pattern_ids],
            np.searchsorted(word_offsets, stops) - 1,
        )
        in_one_text = starts >= word_offsets[text_idx]
        starts, stops, text_idx, pattern_ids = (
            values[in_one_text] for values in (starts, stops, text_idx, pattern_ids)
        )

        item_ids = [set() for _ in range(len(texts))]
        for row_idx, pattern_id in set(zip(text_idx.tolist(), pattern_ids.tolist())):
            item_ids[row_idx] |= self._owners[pattern_id]

        starts, stops, text_idx = _merge_word_ranges(starts, stops, text_idx)
        continuation_bytes = np.flatnonzero(data >> 6 == 2)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        char_base = to_char_offsets(offsets[text_idx] + 1)
        word_base = word_offsets[text_idx]
        bounds = [
            to_char_offsets(byte_starts[starts]) - char_base,
            to_char_offsets(byte_stops[stops - 1]) - char_base,
        ]
        spans = pa.StructArray.from_arrays(
            [*bounds, starts - word_base, stops - word_base],
            ["start", "stop", "first_word", "stop_word"],
        )
        columns = [
            np.diff(word_offsets),
            to_list_array(spans, compute_group_offsets(text_idx, len(texts))),
            pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])

    def _occurrences(self, stream: bytes) -> np.ndarray:
        """Return the offset of each match's trailing space, and its pattern id."""
        matches = self._automaton.iter(stream.decode("latin-1")) if self._owners else ()
        return np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T


def _merge_word_ranges(
    starts: np.ndarray, stops: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent word ranges within each text."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    text_idx = text_idx[order]
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (starts[1:] > max_stops[:-1]) | (text_idx[1:] != text_idx[:-1])
    return (
        starts[is_new_range],
        max_stops[np.roll(is_new_range, -1)],
        text_idx[is_new_range],
    )
