"""Test line deduplication against a brute-force pairwise comparison. All texts are synthetic."""

import random
import re

from ratemill.llm import line_dedup, similar_sets, steps
from ratemill.llm.line_dedup import LineSimilarity, drop_repeated_lines
from tests.llm.support import (
    replace_random_words,
    preserves_extra_columns,
    jaccard_groups,
    table,
    random_words,
)
from tests.support import collect_sorted_rows


def shingles(line: str) -> set[str]:
    line = line.strip(" \t\r").lower()
    return {line[start : start + 7] for start in range(max(len(line) - 6, bool(line)))}


def test_duplicate_groups_match_brute_force(spark_at_scale, plans, monkeypatch):
    rng = random.Random(1)
    base = random_words(rng, 40)
    shared_prefix = random_words(rng, 30)
    edit_chain = [random_words(rng, 40)]
    for _ in range(40):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    lines = [
        *edit_chain,
        *(replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(120)),
    ]
    lines += [
        shared_prefix + random_words(rng, rng.randint(1, 9)) for _ in range(80)
    ] + [random_words(rng, n) for n in range(1, 40)]
    lines += [
        long_line := random_words(rng, 3000),
        replace_random_words(rng, long_line, 40),
        long_line[:1500] + random_words(rng, 1500),
    ]
    rng.shuffle(lines)
    documents = {
        doc_id: [" ".join(line) for line in lines[doc_id::50]] for doc_id in range(50)
    }

    shingle_sets = {
        (doc_id, i): shingles(line)
        for doc_id, doc_lines in documents.items()
        for i, line in enumerate(doc_lines)
    }
    roots = set(jaccard_groups(shingle_sets, 80).values())
    deduplicated = {
        doc_id: [line for i, line in enumerate(doc_lines) if (doc_id, i) in roots]
        for doc_id, doc_lines in documents.items()
    }

    monkeypatch.setattr(similar_sets, "TILE_SIDE", 16)
    docs_df = table(
        spark_at_scale,
        [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in documents.items()],
    )
    # These LSH band settings make false negatives negligible, so the groups must match exactly.
    result_df = plans.add(
        drop_repeated_lines(docs_df, LineSimilarity(bands=18, band_size=2))
    )
    expected = [
        (doc_id, "\n".join(doc_lines), len(documents[doc_id]) - len(doc_lines))
        for doc_id, doc_lines in deduplicated.items()
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_removed") == expected
    assert not plans.leave_the_jvm() and not plans.mention("Cartesian", "NestedLoop")


def test_default_bands_match_pairs_at_threshold_but_not_below(spark):
    rng, rows = random.Random(2), []
    for doc_id in range(1200):
        # Both lines have 90 shingles, so sharing 80 gives a Jaccard similarity of exactly 0.8.
        chars = "".join(map(chr, rng.sample(range(0x4E00, 0x9000), 120)))
        n_shared = 80 - doc_id % 2
        rows.append((doc_id, f"{chars[:96]}\n{chars[90 - n_shared :][:96]}"))
    removed_counts = [
        count
        for _, count in collect_sorted_rows(
            drop_repeated_lines(table(spark, rows)), "doc_id", "n_removed"
        )
    ]
    assert sum(removed_counts[::2]) >= 0.98 * 600 and sum(removed_counts[1::2]) == 0


def test_default_bands_match_lines_with_few_shingles(spark):
    rng, pairs = random.Random(3), []
    for _ in range(500):
        # Each pair has Jaccard similarity 0.8 exactly. The last is long but has only four and five distinct shingles.
        for short_length, long_length, repeats in [
            (10, 11, 1),
            (14, 16, 1),
            (22, 26, 1),
            (34, 41, 1),
            (4, 5, 100),
        ]:
            chars = "".join(map(chr, rng.sample(range(0x4E00, 0x9000), long_length)))
            pairs.append(
                (line := chars[:short_length] * repeats, line + chars[short_length:])
            )
    result_df = drop_repeated_lines(table(spark, enumerate(map("\n".join, pairs))))
    removed_counts = [
        count for _, count in collect_sorted_rows(result_df, "doc_id", "n_removed")
    ]
    matches_per_case = [sum(removed_counts[case_index::5]) for case_index in range(5)]
    assert min(matches_per_case) >= 0.98 * 500, matches_per_case


def test_deduplicates_lines_with_identical_shingles_regardless_of_length(
    spark_at_scale,
):
    rows = [(n, "-=" * n) for n in range(4, 400, 5)] + [
        (500, "Share this"),
        (501, "share this!"),
    ]
    result_df = drop_repeated_lines(table(spark_at_scale, rows))
    assert collect_sorted_rows(result_df.filter("n_removed = 0"), "doc_id") == [
        (4,),
        (500,),
    ]


def test_signatures_match_unfiltered_minhash(spark):
    rng = random.Random(4)
    texts = [" ".join(random_words(rng, n)) for n in (*range(1, 200), 5000)]
    texts += [" ".join(random_words(rng, n)) * 50 for n in range(1, 40)]
    lines_df = table(spark, enumerate(texts)).selectExpr(
        "doc_id AS id", "text", "length(text) AS length"
    )
    expected_df = line_dedup._compute_lsh_bands(
        line_dedup._compute_minhashes(
            line_dedup._bin_shingles(lines_df, 7), 36, lambda bin_index: "true"
        ),
        4,
    )
    assert collect_sorted_rows(
        line_dedup._compute_sketches(lines_df, LineSimilarity())
    ) == collect_sorted_rows(expected_df.drop("empty"))


def count_min_aggregate_input_rows(plan, below_aggregate: bool = False) -> int:
    row_metric = plan.metrics().get("numOutputRows")
    if below_aggregate and row_metric.isDefined():
        return row_metric.get().value()
    below_aggregate, children = (
        below_aggregate or "partial_min" in plan.simpleString(5),
        plan.children(),
    )
    return sum(
        count_min_aggregate_input_rows(children.apply(i), below_aggregate)
        for i in range(children.size())
    )


def test_long_line_shingles_are_pruned_before_aggregation_and_codegen_fits_jit_limit(
    spark, monkeypatch, capsys
):
    session = spark.newSession()
    original_stage = steps.stage
    rng = random.Random(5)
    input_row_counts = []
    session.conf.set("spark.sql.adaptive.enabled", False)

    def stage_with_metrics(df):
        df.collect()
        df.explain("codegen")
        input_row_counts.append(
            count_min_aggregate_input_rows(df._jdf.queryExecution().executedPlan())
        )
        return original_stage(df)

    monkeypatch.setattr(steps, "stage", stage_with_metrics)
    texts = [" ".join(random_words(rng, 500)) for _ in range(100)]
    lines_df = original_stage(
        table(session, enumerate(texts)).selectExpr(
            "doc_id AS id", "text", "length(text) AS length"
        )
    )
    assert line_dedup._compute_sketches(lines_df, LineSimilarity()).count() == len(
        texts
    )
    assert 0 < sum(input_row_counts) < sum(map(len, texts)) / 3
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "First"),
        (1, None),
        (2, ""),
        (3, "first\r\n\n \nHi\nhi"),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [(5, "same id"), (5, "😀 other text"), (6, " TWICE\t")]
    result_df = drop_repeated_lines(table(spark, rows).selectExpr("*", "-1 AS n_lines"))
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_removed") == [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "\n \nHi", 3, 2),
        (4, "twice", 1, 0),
        (4, "twice", 1, 0),
        (5, "same id", 1, 0),
        (5, "😀 other text", 1, 0),
        (6, "", 1, 1),
        (None, "First", 1, 0),
    ]
    assert preserves_extra_columns(result_df)


def test_handles_empty_input(spark):
    assert drop_repeated_lines(table(spark, [])).isEmpty()
