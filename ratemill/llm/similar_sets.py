"""Cluster texts by verified Jaccard similarity using LSH band keys, without enumerating all pairs in a bucket.

1. Verify each text against the most central text it shares a bucket with, and verify every bucket of size two. This
   alone connects a group of near-duplicates of any size with about one comparison per member.
2. Skip pairs that are already in the same group. Split the few buckets that still span multiple groups into tiles,
   prune their cross-group pairs with an exact bound, and verify the remaining candidates.

The resulting groups are identical to those from verifying every pair in every bucket. Bucket sizes are not capped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, struct, when

from ratemill.llm.steps import compact_partitions, join_skewed, store, assign_tiles
from ratemill.llm.union_find import union_find

BITMAP_WORDS = 32

TILE_SIDE = 512


@dataclass(frozen=True)
class JaccardConfig:
    """Threshold and comparison functions. Two texts match if their Jaccard similarity is at least `percent` / 100."""

    percent: int

    # Prefilter on two sketches: returns whether their sets could plausibly match.
    is_plausible: Callable[[Column, Column], Column]

    # Maps two texts to a struct of their sets' intersection size (`shared`) and the sum of both sizes (`total`).
    overlap: Callable[[Column, Column], Column]

    # Maps rows of `id` and `text` to `id`, set `size` and a `bitmap` of `BITMAP_WORDS` longs in which each
    # element toggles one bit. Texts omitted from the output bypass the size and bitmap filters.
    outline: Callable[[DataFrame], DataFrame]


def find_similar_groups(
    sketches: DataFrame,
    texts: DataFrame,
    config: JaccardConfig,
    *known_edges: DataFrame,
) -> DataFrame:
    """Map each matched id (`node`) to the minimum id in its connected component (`root`). Roots have no row.

    `sketches` has `id`, `sketch` and `bands` (an array of longs); `texts` has `id` and `text`. `known_edges` are id
    pairs that are accepted without verification.
    """
    entries = sketches.select("id", explode("bands").alias("bucket"))
    shared_buckets = store(
        compact_partitions(
            entries.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
        )
    )
    members = store(join_skewed(entries, shared_buckets.hint("shuffle_hash"), "bucket"))
    centrality = store(
        compact_partitions(
            members.groupBy("id").agg(F.sum("crowd").alias("centrality"))
        )
    ).hint("shuffle_hash")
    candidates = join_skewed(texts, centrality, "id").join(
        join_skewed(sketches, centrality, "id", "semi"), "id"
    )
    candidates = store(candidates.distinct())

    edges = _verify_pairs(
        _pair_with_bucket_centres(members, centrality), candidates, config
    )
    groups = union_find(reduce(DataFrame.union, known_edges, edges))

    unresolved = store(_find_mixed_bucket_members(members.filter("crowd > 2"), groups))
    if unresolved.isEmpty():
        return groups
    edges = _verify_pairs(
        _find_cross_group_pairs(unresolved, candidates, config), candidates, config
    )
    return groups if edges.isEmpty() else union_find(groups.union(edges))


def _pair_with_bucket_centres(members: DataFrame, centrality: DataFrame) -> DataFrame:
    scored_members = join_skewed(members, centrality, "id")
    centres = scored_members.groupBy("bucket").agg(
        F.max(struct("centrality", "id")).alias("centre")
    )
    grouped = join_skewed(members, centres, "bucket").groupBy(
        "id", when(col("crowd") == 2, col("centre.id"))
    )
    return (
        grouped.agg(F.max("centre")["id"].alias("centre"))
        .filter("id != centre")
        .select("id", "centre")
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: JaccardConfig
) -> DataFrame:
    pairs = pairs.toDF("a_id", "b_id").distinct()
    for side in "ab":
        side_df = candidates.select(
            col("id").alias(f"{side}_id"), struct("sketch", "text").alias(side)
        )
        pairs = join_skewed(pairs, side_df, f"{side}_id")
    plausible = pairs.filter(config.is_plausible(col("a.sketch"), col("b.sketch")))
    overlaps = store(
        plausible.select(
            "a_id", "b_id", config.overlap(col("a.text"), col("b.text")).alias("sets")
        )
    )
    meets_threshold = 100 * col("sets.shared") >= config.percent * (
        col("sets.total") - col("sets.shared")
    )
    return overlaps.filter(meets_threshold).select("a_id", "b_id")


def _find_mixed_bucket_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple groups.

    Each row includes the member's `root`, whether it is in the bucket's largest group (`in_main`), and the number
    of bucket members outside that group (`others`).
    """
    labeled = join_skewed(members, groups.toDF("id", "root"), "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    group_sizes = labeled.groupBy("bucket", "root").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root")).alias("main"), count("*").alias("n")
    )
    return join_skewed(labeled, bucket_stats.filter("n > 1"), "bucket").selectExpr(
        "bucket",
        "id",
        "root",
        "crowd",
        "crowd - main.count AS others",
        "root = main.root AS in_main",
    )


def _find_cross_group_pairs(
    unresolved: DataFrame, candidates: DataFrame, config: JaccardConfig
) -> DataFrame:
    bitmaps = config.outline(
        candidates.join(unresolved, "id", "semi").select("id", "text")
    )
    members = store(
        unresolved.join(candidates.select("id", "bands"), "id").join(
            bitmaps, "id", "left"
        )
    )
    # As struct fields, the bitmap words need no null checks and are read only for pairs that reach the bitmap filter.
    # A null `size` identifies a text without a bitmap.
    word_fields = ", ".join(
        f"coalesce(bitmap[{i}], 0) AS w{i}" for i in range(BITMAP_WORDS)
    )
    members = members.withColumn("bits", expr(f"struct({word_fields})"))

    def with_tiles(df: DataFrame, alias: str) -> DataFrame:
        tile = assign_tiles("id", alias == "a", col("others"), col("crowd"), TILE_SIDE)
        return df.withColumn("tile", tile).alias(alias)

    def exceeds_max_distance(distance_sql: str) -> str:
        return f"{100 + config.percent} * ({distance_sql}) > {100 - config.percent} * (a.size + b.size)"

    # The Hamming distance of two bitmaps is a lower bound on the size of their sets' symmetric difference
    # (Sandes et al., "Bitmap Filter", 2017).
    hamming_terms = [
        f"bit_count(a.bits.w{i} ^ b.bits.w{i})" for i in range(BITMAP_WORDS)
    ]
    # Use CASE to run the cheap checks first, because the optimizer reorders conjunctions. The last branch
    # deduplicates pairs that share several buckets by keeping only the smallest bucket key.
    is_candidate = f"""CASE
        WHEN NOT (b.in_main OR a.root < b.root) OR {exceeds_max_distance("abs(a.size - b.size)")} THEN false
        WHEN {exceeds_max_distance(" + ".join(hamming_terms))} THEN false
        ELSE bucket <= array_min(array_intersect(a.bands, b.bands)) END"""
    pairs = with_tiles(members.filter("NOT in_main"), "a").join(
        with_tiles(members, "b"), ["bucket", "tile"]
    )
    return pairs.filter(is_candidate).select("a.id", "b.id")
