"""Remove near-duplicate lines across the corpus, keeping the first occurrence, using only built-in Spark functions.

Exact duplicates are collapsed first. Each distinct line gets a MinHash signature over all its character shingles.
Candidate pairs that share an LSH band are verified on their full shingle sets, then clustered with union-find.
"""

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_size,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ratemill.functions.expressions import let
from ratemill.llm.similar_sets import BITMAP_WORDS, JaccardConfig, find_similar_groups
from ratemill.llm.steps import compact_partitions, join_skewed, setting, store, stored

_WHITESPACE_CHARS = " \t\r"

# UTF-32 is fixed-width, which allows constant-time access to the n-th character.
_BYTES_PER_CHAR = 4

# A sketch stores three bits of each MinHash value, packed 21 per long.
_MARKS_PER_LONG = 21
_LOW_BITS = int("1" * _MARKS_PER_LONG, 8)

# Lines with fewer characters per bin than this are likely to have an empty bin. Affects performance only.
_CHARS_PER_BIN = 5

# Expected candidates per bin in the first pass, which leaves about 1 in 3,000 bins empty. Affects performance only.
_CANDIDATES_PER_BIN = 8

# Long lines may be repetitive, so sample at least this fraction of their shingles.
_MIN_SAMPLE_FRACTION = 0.25

# Number of possible shingle hash values within a bin.
_HASH_RANGE = 1 << 31

# Above this length, bitmaps are too saturated to distinguish lines.
_BITMAP_CHAR_THRESHOLD = 8192


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity settings: lines match if their `width`-character shingles reach `percent` Jaccard similarity.

    The default LSH bands give 99% recall at 80% similarity, 99.9% at 85%, and 99.99% at 90%, even for short or
    repetitive lines.
    """

    percent: int = 80
    width: int = 7
    bands: int = 9
    band_size: int = 4


def drop_repeated_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove near-duplicate lines from each `text`, keeping the first of each group by `doc_id`, then position.

    Lines are split on LF and compared after lowercasing and trimming spaces, tabs and CR. A line shorter than the
    shingle width is a single shingle. Long lines are never truncated, and blank lines are always kept.

    Returns every row with `n_lines` (the number of non-blank lines) and `n_removed`, overwriting existing columns
    with those names. Null text stays null, and a null `doc_id` sorts first. Rows with the same `doc_id` and `text`
    are treated as one document and all get the same result.
    """
    version = xxhash64("text")
    # Intermediate data is hashes and distinct lines, which do not benefit from dictionary encoding.
    with setting(documents.sparkSession, "parquet.enable.dictionary", False):
        lines_to_keep = _select_lines_to_keep(
            documents.select("doc_id", version.alias("version"), "text"), similarity
        )
    rows = documents.select(
        struct("*").alias("row"),
        struct("doc_id", version.alias("version")).alias("document"),
    )
    rows = join_skewed(rows, lines_to_keep.hint("shuffle_hash"), "document", "left")

    rows = rows.select(
        "row",
        coalesce("kept", array()).alias("kept"),
        split("row.text", "\n").alias("lines"),
    )
    blank_indices = array_compact(
        transform("lines", lambda line, i: when(_is_blank(line), i))
    )
    rows = rows.withColumn("blank", blank_indices)
    output_lines = transform(
        sort_array(concat("kept", "blank")), lambda i: col("lines")[i]
    )
    n_lines = coalesce(array_size("lines") - array_size("blank"), lit(0))
    row = (
        col("row")
        .withField("text", array_join(output_lines, "\n"))
        .withField("n_lines", n_lines)
    )
    return rows.select(
        row.withField("n_removed", n_lines - size("kept")).alias("row")
    ).select("row.*")


@stored
def _select_lines_to_keep(
    documents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return each `document` with `kept`, the indices of its lines that are first in their near-duplicate group."""
    occurrences = documents.select(
        "doc_id", "version", posexplode(split("text", "\n")).alias("number", "line")
    )
    position = struct("doc_id", "version", "number")
    deduped = occurrences.groupBy(lower(_trim_line(col("line"))).alias("text")).agg(
        F.min(position).alias("place")
    )
    lines = store(
        deduped.withColumns(
            {"id": monotonically_increasing_id(), "length": length("text")}
        )
    )
    lines = lines.filter("length > 0")

    jaccard = JaccardConfig(
        similarity.percent,
        lambda a, b: _has_enough_matching_minhashes(a, b, similarity),
        lambda a, b: _compute_overlap(a, b, similarity.width),
        lambda texts: _build_shingle_bitmaps(texts, similarity.width),
    )
    groups = find_similar_groups(
        _compute_sketches(lines, similarity), lines.select("id", "text"), jaccard
    )

    group_members = groups.toDF("id", "root").union(
        groups.select("root", "root").distinct()
    )
    positions = join_skewed(
        lines.select("id", "place"), group_members.hint("shuffle_hash"), "id", "left"
    )
    first_per_group = (
        positions.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("place").alias("place"))
    )
    lines_to_keep = (
        positions.filter("root IS NULL")
        .select("place.*")
        .union(first_per_group.select("place.*"))
    )
    # Pack line indices into 64-bit masks first, so the slow collect_list aggregation sees far fewer rows.
    bitmasks = lines_to_keep.groupBy("doc_id", "version", expr("number & -64 AS first"))
    bitmasks = bitmasks.agg(
        expr("bit_or(1L << (number & 63)) AS bits"), F.max("number").alias("last")
    )
    line_indices = expr(
        "filter(sequence(first, last), number -> getbit(bits, number - first) = 1)"
    )
    document_key = struct("doc_id", "version").alias("document")
    return compact_partitions(
        bitmasks.groupBy(document_key).agg(
            flatten(collect_list(line_indices)).alias("kept")
        )
    )


def _compute_sketches(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute each line's LSH `bands` and a `sketch` that cheaply rejects most false-positive band collisions.

    Aggregating minima costs more than hashing, so the first pass only considers hashes below a threshold. The few
    lines left with an empty bin are recomputed in a second pass. Both paths produce the same signature.
    """
    width = similarity.width
    n_bins = similarity.bands * similarity.band_size
    fraction = (
        _CANDIDATES_PER_BIN * n_bins / greatest(col("length") - width + 1, lit(1))
    )
    own_limit = (
        _hash_threshold(greatest(fraction, lit(_MIN_SAMPLE_FRACTION))) - _HASH_RANGE
    )
    fill_limit = _hash_threshold((fraction - 1) / n_bins)
    with_limits = lines.withColumns({"own_limit": own_limit, "fill_limit": fill_limit})
    is_short = col("length") < _CHARS_PER_BIN * n_bins

    long_signatures = _compute_minhashes(
        _bin_shingles(with_limits.filter(~is_short), width).filter(
            "value <= own_limit"
        ),
        n_bins,
    )
    short_signatures = _compute_minhashes(
        _bin_shingles(with_limits.filter(is_short), width),
        n_bins,
        lambda i: f"{_densification_expr(i)} <= fill_limit",
    )
    first_pass = store(
        compact_partitions(
            _compute_lsh_bands(
                long_signatures.union(short_signatures), similarity.band_size
            )
        )
    )

    incomplete = store(
        compact_partitions(first_pass.filter("empty != 0").select("id", "empty"))
    )
    # For short lines, treat every bin as potentially empty, since any may have been densified in the first pass.
    empty_mask = coalesce(when(~is_short, col("empty")), lit(-1))
    retry_shingles = _bin_shingles(
        join_skewed(lines, incomplete.hint("shuffle_hash"), "id").withColumn(
            "empty", empty_mask
        ),
        width,
    )
    second_pass = _compute_lsh_bands(
        _compute_minhashes(
            retry_shingles, n_bins, lambda i: f"empty & (1L << {i}) != 0"
        ),
        similarity.band_size,
    )
    return (
        first_pass.filter("empty = 0")
        .union(store(compact_partitions(second_pass)))
        .drop("empty")
    )


def _hash_threshold(fraction: Column) -> Column:
    # A non-nullable threshold keeps the aggregation's generated code small enough to compile.
    return coalesce((least(fraction, lit(1)) * _HASH_RANGE).cast("long"), lit(0))


def _compute_lsh_bands(signatures: DataFrame, band_size: int) -> DataFrame:
    """Compute LSH band hashes and packed sketches. A null MinHash at index i sets bit i % 64 of `empty`."""
    minhash_cols = signatures.columns[1:]
    bands = [
        xxhash64(lit(i), *band)
        for i, band in enumerate(_chunk_names(minhash_cols, band_size))
    ]
    sketch = [
        expr(
            " | ".join(
                f"shiftleft({name} & 7L, {3 * i})" for i, name in enumerate(names)
            )
        )
        for names in _chunk_names(minhash_cols, _MARKS_PER_LONG)
    ]
    null_bits = f"transform(array({', '.join(minhash_cols)}), (minimum, at) -> if(minimum IS NULL, 1L << at, 0L))"
    is_complete = reduce(operator.and_, map(isnotnull, sketch))
    empty_mask = when(is_complete, 0).otherwise(
        expr(f"aggregate({null_bits}, 0L, (word, bit) -> word | bit)")
    )
    return signatures.select("id", array(*bands), array(*sketch), empty_mask).toDF(
        "id", "bands", "sketch", "empty"
    )


def _bin_shingles(lines: DataFrame, width: int) -> DataFrame:
    """Explode lines into one row per shingle, with its `hash` and the negative candidate `value` for its own bin."""
    shingle_bytes = width * _BYTES_PER_CHAR
    encoded = lines.withColumn("wide", encode("text", "UTF-32"))
    shingles = encoded.withColumn("start", explode(_starts(col("wide"), shingle_bytes)))
    # Make the hash look nondeterministic so the optimizer does not recompute it in a pushed-down filter.
    hash_col = when(
        spark_partition_id() >= 0, xxhash64(substring("wide", "start", shingle_bytes))
    ).otherwise(0)
    hashes = shingles.withColumn("hash", hash_col)
    return hashes.selectExpr("*", f"int(hash | -{_HASH_RANGE}) AS value")


def _compute_minhashes(
    shingles: DataFrame, n_bins: int, fill_filter: Callable[[int], str] | None = None
) -> DataFrame:
    """Hash shingles into `n_bins` bins and take the minimum of each (Li et al., "One Permutation Hashing").

    An empty bin is densified with the minimum bin-specific hash of the shingles passing `fill_filter`, or is null
    if there are none. Copying another bin instead would let one differing shingle in a short line change every band.
    """

    def build_min_expr(i: int) -> str:
        if fill_filter:
            return f"min(if(bin = {i}, value, int({_densification_expr(i)}))) FILTER (WHERE bin = {i} OR {fill_filter(i)})"
        return f"min(value) FILTER (WHERE bin = {i})"

    binned = shingles.selectExpr("*", f"int((hash >>> 40) * {n_bins} >> 24) AS bin")
    return binned.groupBy("id").agg(
        *(expr(f"{build_min_expr(i)} AS m{i}") for i in range(n_bins))
    )


def _densification_expr(bin_index: int) -> str:
    """Return SQL for a shingle's fallback hash in another bin. It is non-negative, so that bin's own values win."""
    return f"(xxhash64(hash ^ {bin_index}) >>> 33)"


def _chunk_names(names: list[str], chunk_size: int) -> list[list[str]]:
    return [
        names[start : start + chunk_size] for start in range(0, len(names), chunk_size)
    ]


def _has_enough_matching_minhashes(
    a: Column, b: Column, similarity: LineSimilarity
) -> Column:
    """Check whether enough MinHash values match, using a cutoff with a false-negative rate below 1 in 100,000."""
    n = similarity.bands * similarity.band_size
    p = similarity.percent / 100
    mismatch_cdf = accumulate(
        math.comb(n, k) * (1 - p) ** k * p ** (n - k) for k in range(n + 1)
    )
    max_mismatches = next(
        k for k, probability in enumerate(mismatch_cdf) if probability > 1 - 1e-5
    )
    xor_words = [a[i].bitwiseXOR(b[i]) for i in range(math.ceil(n / _MARKS_PER_LONG))]
    mismatches = [
        word.bitwiseOR(shiftright(word, 1)).bitwiseOR(shiftright(word, 2))
        for word in xor_words
    ]
    return (
        reduce(
            operator.add, (bit_count(word.bitwiseAND(_LOW_BITS)) for word in mismatches)
        )
        <= max_mismatches
    )


def _hash_shingles(line: Column, width: int) -> Column:
    shingle_bytes = width * _BYTES_PER_CHAR

    def compute_hashes(encoded: Column) -> Column:
        return transform(
            _starts(encoded, shingle_bytes),
            lambda start: xxhash64(substring(encoded, start, shingle_bytes)),
        )

    return let(encode(line, "UTF-32"), compute_hashes)


def _compute_overlap(a: Column, b: Column, width: int) -> Column:
    # array_distinct preserves order, so the separator's position gives the size of the left set.
    left = _hash_shingles(a, width)
    right = _hash_shingles(b, width)
    separator = xxhash64(lit(b""))
    union = array_distinct(concat(left, array(separator), right))
    total = array_position(union, separator) - 1 + size(array_distinct(right))
    return struct((total - (size(union) - 1)).alias("shared"), total.alias("total"))


def _build_shingle_bitmaps(lines: DataFrame, width: int) -> DataFrame:
    short_lines = lines.filter(length("text") <= _BITMAP_CHAR_THRESHOLD)
    shingle_sets = short_lines.select(
        "id", array_distinct(_hash_shingles(col("text"), width)).alias("set")
    )
    shingles = shingle_sets.select("id", explode_outer("set").alias("shingle"))
    bits = shingles.selectExpr(
        "id",
        f"(shingle >>> 6) % {BITMAP_WORDS} AS word",
        "1L << int(shingle & 63) AS bit",
    )
    words = (
        expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {word}), 0)")
        for word in range(BITMAP_WORDS)
    )
    return bits.groupBy("id").agg(
        count("*").alias("size"), array(*words).alias("bitmap")
    )


def _starts(encoded: Column, shingle_bytes: int) -> Column:
    return sequence(
        lit(1),
        greatest(length(encoded) - shingle_bytes + 1, lit(1)),
        lit(_BYTES_PER_CHAR),
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(_WHITESPACE_CHARS)) == ""


def _trim_line(line: Column) -> Column:
    # Spark's rtrim scans the whole string, so only apply it to lines with trailing whitespace.
    needs_rtrim = reduce(operator.or_, map(line.endswith, _WHITESPACE_CHARS))
    return ltrim(
        when(needs_rtrim, rtrim(line, lit(_WHITESPACE_CHARS))).otherwise(line),
        lit(_WHITESPACE_CHARS),
    )
