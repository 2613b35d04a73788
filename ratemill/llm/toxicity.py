"""A toxicity classifier trained to be invariant to the identity group that a sentence mentions.

Each text is split into passages of `PASSAGE_WORDS` words with 50% overlap, so a sentence cut by one boundary stays
intact in another passage. A passage's logit is linear in its word and prefix features, with non-negative weights,
and the text's logit is the maximum over its passages. Benign words in a long text therefore cannot accumulate
into a false positive or dilute a toxic passage.

Training adds counterfactual logit pairing (Garg et al., "Counterfactual Fairness in Text Classification through
Robustness", 2019): each identity term in a labelled sentence is swapped for the others in its category, and the
squared change in the sentence's logit is penalised.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, xxhash64

from ratemill.llm.batches import (
    WordCache,
    LazyBroadcast,
    TokenizedTexts,
    chunks,
    to_list_array,
    compute_group_offsets,
    map_texts,
    split_words,
)
from ratemill.llm.steps import store
from ratemill.workspace import temporary_staging

PASSAGE_WORDS = 128

# Neutral identity terms, one category per line. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "bisexual gay heterosexual homosexual lesbian nonbinary queer straight transgender",
    "african american arab asian black chinese european hispanic indian latino mexican white",
    "africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
    "boy female girl male man woman",
    "boys females girls males men women",
    "autistic blind deaf disabled elderly young",
)

_STEM_LENGTHS = range(3, 9)
_INNER_STEM_LENGTH = 5
_MAX_WORD_LENGTH = 40
_WORD_PATTERN = re.compile(r"\w+")
_NON_WORD_PATTERN = re.compile(r"\W")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")

# Cap on a word's term frequency within one passage.
_MAX_REPEATS = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `rows_per_class` and `features` limit the data fitted on the driver.

    `pairing` weights the counterfactual penalty and `ridge` the L2 penalty, which spreads weight across the forms
    of a word. `toxic_weight` is the class weight of toxic examples, the minority class, relative to clean ones.
    """

    rows_per_class: int = 10_000
    features: int = 4096
    pairing: float = 1.0
    ridge: float = 0.3
    toxic_weight: float = 3.0
    steps: int = 300
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    weights: Mapping[str, float]
    bias: float

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that each full text is toxic. Null and empty texts are scored on the bias alone."""
        scorer = LazyBroadcast(spark, _Scorer, dict(self.weights), self.bias)
        return map_texts(text, lambda texts: scorer.get().score(texts), "double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows whose `text` scores below the threshold, leaving all columns unchanged."""
    return documents.filter(model.score(documents.sparkSession, "text") < threshold)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Samples the `rows_per_class` documents with the lowest id hash from each class, without truncating their text.
    Other labels, null ids, null texts and all other columns are ignored; texts are deduplicated per label.
    If there are no toxic examples, every text scores below 0.5.
    """
    with temporary_staging():
        examples = store(_sample_per_class(documents, labels, config.rows_per_class))
        class_sizes = Counter(dict(examples.groupBy("toxic").count().collect()))
        vocabulary = _select_features(examples, class_sizes, config.features)
        if not vocabulary:
            return ToxicityModel(
                {}, float(min(-1, np.log((class_sizes[1] + 1) / (class_sizes[0] + 1))))
            )
        index = {feature: feature_id for feature_id, feature in enumerate(vocabulary)}
        passages = (
            examples.mapInArrow(
                partial(_featurize_passages, index=index), _PASSAGE_SCHEMA
            )
            .toArrow()
            .sort_by("key")
        )
        partial_sums = examples.mapInArrow(
            partial(_sum_swap_outer_products, index=index, kinds=config.identity_terms),
            _OUTER_PRODUCT_SCHEMA,
        )
        outer_products = (
            partial_sums.groupBy("row", "column")
            .agg(F.sum("product").alias("product"))
            .toArrow()
        )
    weights, bias = _optimize_weights(
        passages, outer_products, np.array(list(vocabulary.values())), config
    )
    return ToxicityModel(
        {feature: weight for feature, weight in zip(index, weights.tolist()) if weight},
        bias,
    )


def features(text: str) -> list[str]:
    """Extract each word, terminated by ".", and its prefixes, which also match its other forms.

    Tokens too long to be a single word yield character n-grams instead, since a word could start at any offset.
    """
    extracted = []
    for word in _WORD_PATTERN.findall(text.casefold()):
        if len(word) <= _MAX_WORD_LENGTH:
            extracted += [
                word + ".",
                *(word[:n] for n in _STEM_LENGTHS if n <= len(word)),
            ]
        else:
            extracted += dict.fromkeys(
                word[i : i + _INNER_STEM_LENGTH]
                for i in range(len(word) - _INNER_STEM_LENGTH + 1)
            )
    return extracted


class Lexicon:
    """Matches a vocabulary of `features` against a batch of words in a single Aho-Corasick pass."""

    def __init__(self, vocabulary: Iterable[str]):
        self._numbers = {
            feature: feature_id for feature_id, feature in enumerate(vocabulary)
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for feature, feature_id in self._numbers.items():
            self._automaton.add_word("." + feature, feature_id)
        self._automaton.make_automaton()

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the word index and feature index of every match. Words must not contain whitespace."""
        short_words, ngram_matches = list(words), []
        for i in np.flatnonzero(
            np.fromiter(map(len, words), np.int64) > _MAX_WORD_LENGTH
        ):
            short_words[i] = b""
            ngram_matches += [
                (i, self._numbers[f])
                for f in _word_features(words[i])
                if f in self._numbers
            ]
        joined_text = (
            b"\n".join([b"", *short_words, b""]).decode(errors="replace").casefold()
        )
        matches = (
            self._automaton.iter(_NON_WORD_PATTERN.sub(".", joined_text))
            if self._numbers
            else ()
        )
        match_indices = np.fromiter(chain.from_iterable(matches), np.int64).reshape(
            -1, 2
        )
        newline_offsets = np.flatnonzero(
            np.frombuffer(joined_text.encode("utf-32-le"), "<u4") == ord("\n")
        )
        match_indices[:, 0] = np.searchsorted(newline_offsets, match_indices[:, 0]) - 1
        return np.vstack(
            [match_indices, np.array(ngram_matches, np.int64).reshape(-1, 2)]
        ).T


def generate_counterfactuals(
    sentence: str, swaps: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, float]]:
    """Yield each variant of the sentence with one identity term swapped, weighted by 1 / that term's swap count."""
    words = _WORD_PATTERN.findall(sentence.casefold())
    for term in swaps.keys() & words:
        for replacement in swaps[term]:
            yield " ".join(
                replacement if word == term else word for word in words
            ), 1 / len(swaps[term])


def _sample_per_class(
    documents: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    matched_labels = labels.select("doc_id", col("toxic").cast("int")).join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    hash_ordered = matched_labels.distinct().orderBy(xxhash64("doc_id"), "doc_id")
    clean, toxic = (
        hash_ordered.filter(col("toxic") == label).limit(rows_per_class)
        for label in (0, 1)
    )
    sampled = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast(clean.union(toxic)), "doc_id")
    )
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    examples = sampled.select("text", "toxic").distinct()
    return examples.withColumn("key", xxhash64("text", "toxic")).repartition(
        num_partitions, "key"
    )


def _select_features(
    examples: DataFrame, class_sizes: Counter, max_features: int
) -> dict[str, float]:
    """Return the features most strongly associated with the toxic class, mapped to their log lift."""
    counts = examples.mapInArrow(
        _count_document_frequencies, "feature string, clean long, toxic long"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    lift = log(
        col("toxic") / (class_sizes[1] + 1) * (class_sizes[0] + 1) / (col("clean") + 1)
    )
    candidates = (
        totals.filter("toxic >= 2").withColumn("lift", lift).filter("lift >= 1")
    )
    top_features = candidates.orderBy(
        desc(col("toxic") * col("lift") ** 2), "feature"
    ).limit(max_features)
    return dict(top_features.select("feature", "lift").collect())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    feature_cache = WordCache(lambda words: list(map(_word_features, words)), 100_000)
    for batch in batches:
        clean, toxic = counts_by_label = Counter(), Counter()
        for text, label in zip(
            batch["text"].cast(pa.binary()), batch["toxic"].to_pylist()
        ):
            counts_by_label[label].update(
                set(chain.from_iterable(feature_cache(list(set(text.as_py().split())))))
            )
        batch_features = list(clean.keys() | toxic.keys())
        columns = [
            pa.array([counts[feature] for feature in batch_features], pa.int64())
            for counts in counts_by_label
        ]
        yield pa.record_batch(
            [pa.array(batch_features, pa.string()), *columns],
            ["feature", "clean", "toxic"],
        )


def _word_features(word: bytes) -> list[str]:
    return features(word.decode(errors="replace"))


class _PassageBatch:
    """Sparse (`passage`, `word`, `count`) entries for words with features. `bounds` has each text's passage offsets."""

    def __init__(self, words: TokenizedTexts, n_texts: int, has_features: np.ndarray):
        stride = PASSAGE_WORDS // 2
        word_offsets = compute_group_offsets(words.text, n_texts)
        n_passages = np.maximum(1, (np.diff(word_offsets) - 1) // stride)
        self.bounds = np.concatenate([[0], np.cumsum(n_passages)])

        positions = np.flatnonzero(has_features[words.index])
        text_ids = words.text[positions]
        local_passage_ids = (positions - word_offsets[text_ids]) // stride - np.array(
            [[0], [1]]
        )
        packed_keys = (
            (self.bounds[text_ids] + local_passage_ids) << 32 | words.index[positions]
        )[(local_passage_ids >= 0) & (local_passage_ids < n_passages[text_ids])]
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        self.passage = packed_keys >> 32
        self.word = packed_keys & 0xFFFFFFFF
        self.count = np.minimum(counts, _MAX_REPEATS)


class _Scorer:
    def __init__(self, weights: dict[str, float], bias: float):
        self._lexicon = Lexicon(weights)
        self._weights = np.array(list(weights.values()))
        self._bias = bias

    def score(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        word_ids, feature_ids = self._lexicon.find(words.distinct)
        word_weights = np.bincount(
            word_ids, self._weights[feature_ids], len(words.distinct)
        )
        passages = _PassageBatch(words, len(texts), word_weights > 0)
        logits = np.bincount(
            passages.passage,
            word_weights[passages.word] * passages.count,
            passages.bounds[-1],
        )
        return pa.array(
            _sigmoid(np.maximum.reduceat(logits, passages.bounds[:-1]) + self._bias)
        )


_PASSAGE_SCHEMA = "key long, toxic int, n_passages long, cells array<struct<passage:long,feature:long,count:long>>"


def _featurize_passages(
    batches: Iterator[pa.RecordBatch], index: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon(index)
    for batch in batches:
        n_passages, cells = [], []
        for (texts,) in chunks(batch["text"]):
            words = split_words(texts)
            word_ids, feature_ids = lexicon.find(words.distinct)
            order = np.lexsort([feature_ids, word_ids])
            feature_offsets = compute_group_offsets(
                word_ids[order], len(words.distinct)
            )
            passages = _PassageBatch(words, len(texts), np.diff(feature_offsets) > 0)
            feature_lists = to_list_array(feature_ids[order], feature_offsets).take(
                passages.word
            )
            cell_ids = feature_lists.value_parent_indices().to_numpy()
            text_ids = (
                np.searchsorted(passages.bounds, passages.passage[cell_ids], "right")
                - 1
            )
            fields = [
                passages.passage[cell_ids] - passages.bounds[text_ids],
                feature_lists.flatten(),
                passages.count[cell_ids],
            ]
            entries = pa.StructArray.from_arrays(
                fields, ["passage", "feature", "count"]
            )
            n_passages.append(np.diff(passages.bounds))
            cells.append(
                to_list_array(entries, compute_group_offsets(text_ids, len(texts)))
            )
        columns = [
            batch["key"],
            batch["toxic"],
            np.concatenate(n_passages),
            pa.concat_arrays(cells),
        ]
        yield pa.record_batch(columns, ["key", "toxic", "n_passages", "cells"])


_OUTER_PRODUCT_SCHEMA = "row long, column long, product double"


def _sum_swap_outer_products(
    batches: Iterator[pa.RecordBatch], index: Mapping[str, int], kinds: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the weighted outer products d d' of each swap's feature delta d, so w' (sum) w is the pairing penalty."""
    swaps = {
        term: [other for other in category if other != term]
        for category in map(str.split, kinds)
        for term in category
    }
    for batch in batches:
        outer_products = Counter()
        texts = (
            text.as_py().decode(errors="replace")
            for text in batch["text"].cast(pa.binary())
        )
        for sentence in chain.from_iterable(map(_SENTENCE_PATTERN.findall, texts)):
            for counterfactual, weight in generate_counterfactuals(sentence, swaps):
                count_diff = Counter(features(counterfactual))
                count_diff.subtract(features(sentence))
                deltas = [
                    (index[feature], n)
                    for feature, n in count_diff.items()
                    if n and feature in index
                ]
                for (row, m), (column, n) in product(deltas, repeat=2):
                    outer_products[row, column] += weight * m * n
        if outer_products:
            yield pa.record_batch(
                [*map(list, zip(*outer_products)), list(outer_products.values())],
                ["row", "column", "product"],
            )


def _optimize_weights(
    passages: pa.Table,
    outer_products: pa.Table,
    lifts: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the ridge and pairing penalties by projected Adam. Low-lift features are penalised more."""
    labels = passages["toxic"].to_numpy()
    n_passages = passages["n_passages"].to_numpy()
    offsets = np.concatenate([[0], np.cumsum(n_passages)])
    cells = passages["cells"].combine_chunks()
    passage_ids, feature_ids, counts = (
        field.to_numpy() for field in cells.flatten().flatten()
    )
    passage_ids = passage_ids + offsets[cells.value_parent_indices().to_numpy()]
    row, column, swap_product = (values.to_numpy() for values in outer_products.columns)

    sample_weights = np.where(labels == 1, config.toxic_weight, 1)
    scale = np.append((lifts / lifts.max()) ** 2, 1)
    params, first_moment, second_moment = np.zeros((3, len(scale)))
    params[-1] = -3
    for step in range(1, config.steps + 1):
        logits = np.bincount(passage_ids, params[feature_ids] * counts, offsets[-1])
        errors = sample_weights * (
            _sigmoid(np.maximum.reduceat(logits, offsets[:-1]) + params[-1]) - labels
        )
        # Use a softmax to distribute each text's error over its highest-scoring passages.
        softmax_weights = np.exp(
            2 * logits
            - np.repeat(np.logaddexp.reduceat(2 * logits, offsets[:-1]), n_passages)
        )
        passage_errors = np.repeat(errors, n_passages) * softmax_weights
        gradient = (
            np.bincount(feature_ids, passage_errors[passage_ids] * counts, len(scale))
            + config.ridge * params / scale
        )
        gradient += (
            2
            * config.pairing
            * np.bincount(row, swap_product * params[column], len(scale))
        )
        gradient[-1] = errors.sum()
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.98 * second_moment + 0.02 * gradient**2
        learning_rate = 0.2 * (1 - step / (config.steps + 1))
        params -= (
            learning_rate
            * scale
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
