"""Process Arrow batches of text in size-bounded chunks within Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 4 << 20

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about one chunk, unless a limit is already configured.

    By default a batch can reach 64 MB, and each task holds several copies of it outside the executor's heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        # Leave headroom: a batch includes the row that takes it over the limit, and should still fit in one chunk.
        spark.conf.set(BATCH_BYTES_CONF, CHUNK_BYTES * 3 // 4)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one chunk at a time (see `chunks`)."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(*chunk) for texts in batches for chunk in chunks(texts))

    # Marked nondeterministic to keep the optimizer from duplicating the UDF call in every filter and field access.
    return arrow_udf(apply, return_type).asNondeterministic()(text)


def map_text_pairs(
    left: Column, right: Column, func: Callable[..., pa.Array], return_type: str
) -> Column:
    """Apply `func` to a pair of text columns as an Arrow UDF, one chunk at a time (see `chunks`)."""

    def apply(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*chunk) for chunk in chunks(left_texts, right_texts)]
        )

    return arrow_udf(apply, return_type).asNondeterministic()(left, right)


def chunks(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Split text columns on row boundaries into chunks of about `CHUNK_BYTES`, replacing nulls with empty strings."""
    columns = [pc.fill_null(texts, "") for texts in columns]
    cumulative_bytes = sum(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        for texts in columns
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries, len(cumulative_bytes)]):
        yield [texts.slice(start, stop - start) for texts in columns]
    pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def compute_group_offsets(owners: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the offsets that delimit each group in `owners`, a sorted array of group ids."""
    return np.searchsorted(owners, np.arange(n_groups + 1))


def to_list_array(values: Any, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    For each word, `index` is its position in the vocabulary `distinct`, and `text` is the index of its source text.
    """

    distinct: list[bytes]
    index: np.ndarray
    text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so Python code processes each distinct word only once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy()[is_word],
        pc.list_parent_indices(word_lists).to_numpy()[is_word],
    )


class WordCache:
    """Caches the per-word results of an expensive function. The cache is cleared once it exceeds `capacity` entries."""

    def __init__(self, compute: Callable[[list], list], capacity: int = 500_000):
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def __call__(self, words: list) -> list:
        cache = self._known
        if len(cache) > self._capacity:
            cache.clear()
        misses = [word for word in words if word not in cache]
        cache.update(zip(misses, self._compute(misses)))
        return list(map(cache.__getitem__, words))


class ArrowWordCache:
    """An Arrow-backed `WordCache` for binary values, limited to `capacity` bytes. Input words must be distinct."""

    def __init__(
        self, compute: Callable[[list[bytes]], list[bytes]], capacity: int = 24 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._forget()

    def __call__(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        new_values = pa.array(
            self._compute(misses.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays([self._values, new_values])
        result = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._capacity:
            self._forget()
        return result

    def _forget(self) -> None:
        self._words = self._values = pa.array([], pa.large_binary())


class LazyBroadcast:
    """Broadcasts plain data of bounded size and lazily builds an object from it, once per Python worker."""

    def __init__(self, spark: SparkSession, build: Callable, *data: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]
