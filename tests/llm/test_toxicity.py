"""Test the toxicity classifier on held-out rows. The insults and sentences about identity groups are synthetic."""

import random
import zlib

import pytest

from ratemill.llm import queries, toxicity
from ratemill.llm.toxicity import (
    PASSAGE_WORDS,
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
)
from tests.llm.support import (
    preserves_extra_columns,
    read_sample_rows,
    table,
    random_words,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def fit(spark, examples: list[tuple], **options):
    docs_df = table(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels_df = table(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    return fit_toxicity(docs_df, labels_df, TrainingConfig(**options))


def score_texts(spark, model, *texts: str | None) -> list[float]:
    return [
        score
        for _, score in collect_sorted_rows(
            table(spark, enumerate(texts)).select("doc_id", model.score(spark, "text"))
        )
    ]


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Return biased training data: two identity groups appear only in toxic texts, the rest only in non-toxic ones."""
    rng = random.Random(1)
    examples = [(None, 1), ("unlabelled", None), ("", 0)]
    filler = random_words(rng, 60)
    insults = ["nitwit", "blockhead", "dunce", "oaf", "buffoon"]
    for i in range(600):
        group = rng.choice(
            ["muslim", "gay"] if i % 4 == 0 else ["christian", "straight", "local"]
        )
        noun = rng.choice(insults if i % 4 == 0 else filler)
        examples.append(
            (
                f"{' '.join(rng.sample(filler, 8))}. You are a {group} {noun}!",
                int(i % 4 == 0),
            )
        )
    return examples


@pytest.fixture(scope="module")
def model(spark, lopsided):
    return fit(spark, lopsided + lopsided[:20])


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_abuse(
    spark, lopsided, model
):
    texts = (
        "I am a gay muslim teacher.",
        "I am a straight christian teacher.",
        "What a christian nitwit!",
    )
    assert score_texts(spark, fit(spark, lopsided, pairing=0), texts[0])[0] > 0.7
    neutral_score, counterfactual_score, abuse_score = score_texts(spark, model, *texts)
    assert (
        neutral_score < 0.05
        and abs(neutral_score - counterfactual_score) < 0.01
        and abuse_score > 0.7
    )


def test_counterfactuals_swap_each_identity_term_within_its_category():
    swaps = {"deaf": ["blind", "young"], "men": ["women"]}
    assert sorted(generate_counterfactuals("Deaf men", swaps)) == [
        ("blind men", 0.5),
        ("deaf women", 1),
        ("young men", 0.5),
    ]


def test_lexicon_lookup_matches_per_word_feature_extraction():
    rng = random.Random(2)
    # The last fragment is intentionally invalid UTF-8.
    fragments = [
        *map(
            str.encode,
            [
                "oaf",
                "OAF",
                "ß",
                "ΐ",
                "İ",
                "ﬃ",
                "字",
                "😀",
                ".",
                "-",
                "_",
                "7",
                "so" * 9,
            ],
        ),
        b"\xe2\x82",
    ]
    words = [b"".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(3000)]
    word_features = [toxicity.features(word.decode(errors="replace")) for word in words]
    vocabulary = {
        feature: i for i, feature in enumerate(sorted(set().union(*word_features))[::2])
    }
    expected = [
        [i, vocabulary[feature]]
        for i, features in enumerate(word_features)
        for feature in features
        if feature in vocabulary
    ]
    assert sorted(toxicity.Lexicon(vocabulary).find(words).T.tolist()) == sorted(
        expected
    )
    assert (
        toxicity.Lexicon([]).find(words).size
        == toxicity.Lexicon(vocabulary).find([]).size
        == 0
    )


def test_scores_texts_without_truncation_and_handles_edge_cases(spark, model):
    benign_text = "all is well " * 100_000
    null_score, empty_score, benign_score, toxic_suffix_score, unspaced_score = (
        score_texts(
            spark,
            model,
            None,
            "",
            benign_text,
            benign_text + "NITWIT!",
            "so" * 30 + "nitwit",
        )
    )
    assert (
        null_score == empty_score < unspaced_score
        and benign_score < 0.05
        and toxic_suffix_score > 0.7
    )


def test_sums_weights_of_nearby_but_not_distant_words_at_any_offset(spark):
    model = ToxicityModel({"oaf.": 3.0, "dunce.": 3.0}, -4.0)
    offsets = range(2 * PASSAGE_WORDS + 2)

    def score_with_gap(gap: int) -> list[float]:
        return score_texts(
            spark,
            model,
            *("so " * offset + "oaf " + "so " * gap + "dunce" for offset in offsets),
        )

    assert (
        min(score_with_gap(0) + score_with_gap(PASSAGE_WORDS // 2 - 1))
        > 0.7
        > max(score_with_gap(PASSAGE_WORDS - 1))
    )


def test_drops_toxic_rows_and_leaves_others_unchanged(spark, model):
    filtered_df = drop_toxic(
        table(spark, [(1, "nitwit"), (2, None), (None, "hello"), (3, "hi"), (3, "hi")]),
        model,
        0.7,
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (2,),
        (3,),
        (3,),
        (None,),
    ] and preserves_extra_columns(filtered_df)
    assert drop_toxic(table(spark, []), model, 0.7).isEmpty()


@pytest.mark.parametrize("examples", [[], [("fine", 0), ("fine too", 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, examples):
    assert all(
        0 <= score < 0.5
        for score in score_texts(
            spark, fit(spark, examples), "nitwit", "word " * 50_000
        )
    )


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    result = collect_sorted_rows(queries.toxicity_scores(spark, sample_dir))
    assert [row[:1] for row in result] == sorted(
        read_sample_rows(sample_dir, "documents", "doc_id")
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in result
    )
    clean_doc_flags, toxic_doc_flags = (
        [row[3] for row in result if row[1] and labels.get(row[0]) == label]
        for label in (0, 1)
    )
    assert sum(toxic_doc_flags) >= 0.65 * len(toxic_doc_flags) and sum(
        clean_doc_flags
    ) <= 0.02 * len(clean_doc_flags)
