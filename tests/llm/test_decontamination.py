"""Test benchmark decontamination against a brute-force n-gram search. Documents and items are synthetic."""

import hashlib
import random
import re

import pytest

from ratemill.llm import queries
from ratemill.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests.llm.support import preserves_extra_columns, read_sample_rows, table
from tests.support import collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_search(
    documents: list[tuple], items: list[tuple], window: int
) -> dict[int, tuple]:
    item_ids_by_ngram, results = {}, {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            item_ids_by_ngram.setdefault(
                tuple(tokens[start : start + window]), set()
            ).add(str(item_id))
    for doc_id, text in documents:
        tokens = tokenize(text)
        spans = [
            range(start, start + n)
            for n in set(map(len, item_ids_by_ngram))
            for start in range(len(tokens) - n + 1)
        ]
        matches = {
            span: item_ids_by_ngram[ngram]
            for span in spans
            if (ngram := tuple(tokens[span.start : span.stop])) in item_ids_by_ngram
        }
        results[doc_id] = (
            len(tokens),
            set().union(*matches),
            sorted(set().union(*matches.values())),
        )
    return results


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 150], ids=["one_automaton", "several"]
)
def test_spans_cover_matched_words_in_original_text(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_text(n_words: int) -> str:
        parts = zip(
            rng.choices(["a", "A", "b", "ab", "é", "É", "😀", "7"], k=n_words),
            rng.choices([" ", ", ", "\n_"], k=n_words),
        )
        return (
            rng.choice(["", "("])
            + "".join(word + separator for word, separator in parts)[
                : rng.choice([None, -1])
            ]
        )

    items = [(n, generate_text(rng.randint(2, 9))) for n in range(14)] + [
        (3, generate_text(5)),
        (20, None),
        (21, "?!"),
    ]
    documents = [(n, generate_text(rng.randint(0, 40))) for n in range(200)] + [
        (200, None),
        (201, generate_text(60_000)),
    ]
    expected = reference_search(documents, items, 4)
    options = {"window": 4, "automaton_bytes": automaton_bytes}
    result = find_benchmark_passages(
        table(spark, documents), table(spark, items, ITEM_SCHEMA), **options
    ).collect()
    assert len(result) == len(documents)
    for row in result:
        matched_indices, tokens = {
            n for span in row.spans for n in range(span.first_word, span.stop_word)
        }, tokenize(row.text)
        assert (row.n_words, matched_indices, row.item_ids) == expected[
            row.doc_id
        ] and row.n_hit == len(matched_indices)
        assert all(
            previous.stop_word < current.first_word
            for previous, current in zip(row.spans, row.spans[1:])
        )
        assert all(
            tokenize(row.text[s.start : s.stop]) == tokens[s.first_word : s.stop_word]
            for s in row.spans
        )


def test_matches_question_and_answer_fields_but_not_across_documents(spark):
    items_df = table(
        spark,
        [(None, "What is blue?", "The sky")],
        "item_id long, question string, answer string",
    )
    rows = [
        (1, "what is"),
        (2, "blue"),
        (3, "THE-SKY"),
        (4, "the skyline"),
        (4, "the skyline"),
        (None, None),
    ]
    clean_df = drop_contaminated(
        table(spark, rows).coalesce(1), items_df, fields=["question", "answer"]
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (1,),
        (2,),
        (4,),
        (4,),
        (None,),
    ] and preserves_extra_columns(clean_df)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result_df = find_benchmark_passages(
        table(spark, [(1, "a b")]).selectExpr("*", "9 AS n_hit"),
        table(spark, [], ITEM_SCHEMA),
    )
    assert collect_sorted_rows(result_df, "n_words", "n_hit") == [(2, 0)]
    assert find_benchmark_passages(
        table(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()


def test_sample_data_matches_reference_search(spark, sample_dir):
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = reference_search(
        documents, read_sample_rows(sample_dir, "benchmark", "item_id", "text"), 10
    )
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, sample_dir).drop("spans")
    ) == [
        (
            doc_id,
            n_words,
            len(matched_indices),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(matched_indices),
        )
        for doc_id, (n_words, matched_indices, item_ids) in sorted(expected.items())
    ]
