"""Identify the language of web pages by combining signals from their text, markup and URL.

    P(language | page)  is proportional to  P(text | language) * P(declared | language) * P(language | host)

The first factor is a naive Bayes model of byte trigrams. The other two are estimated from that model's predictions
on all pages, so unreliable markup is down-weighted. Priors are smoothed hierarchically: host towards domain, domain
towards suffix, and suffix towards a mix of the crawl-wide distribution and the main language of the suffix's country.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
    zip_with,
)

from ratemill.functions.expressions import let
from ratemill.llm.batches import chunks, to_list_array, map_texts, get_bytes_and_offsets
from ratemill.llm.steps import join_skewed, store, stored

UNKNOWN = "und"

# These bound the size of the broadcast model, which has one entry per language and bucket.
MAX_LANGUAGES = 256
HASH_BUCKETS = 1 << 16

# Country suffixes that have one dominant language.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "de": "at de li",
    "en": "au gov ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "zh": "cn tw",
}

_COUNTRY_SHARE = 0.8

# Prior pseudocount: a declared language starts out as correct on this many pages and incorrect on one.
_TRUSTED_DECLARATIONS = 9

_SPACE_BYTE = ord(" ")
_LETTER_TABLE = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalpha() else _SPACE_BYTE
        for byte in range(256)
    ],
    np.uint32,
)

_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|$)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|$)|<[^<>]*+>|&#?\w{1,12};"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TrigramModel:
    languages: Sequence[str]
    log_chances: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: Column | str) -> Column:
        """Return an array of per-language log-likelihoods for each full text; all zeros if it has no letters."""
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_chances)

        def score(texts: pa.Array) -> pa.Array:
            buckets, text_idx = _hash_trigrams(texts)
            sums = [
                np.bincount(text_idx, log_probs[buckets], len(texts))
                for log_probs in broadcast_log_probs.value
            ]
            # Each byte appears in three highly correlated trigrams, so divide by 3 to avoid overcounting evidence.
            return to_list_array(
                np.column_stack(sums).ravel() / 3, np.arange(len(texts) + 1) * len(sums)
            )

        return map_texts(text, score, "array<double>")


def fit_trigrams(documents: DataFrame) -> TrigramModel:
    """Fit a trigram model on `text` labelled by `lang`. With no labelled text, the only language is `UNKNOWN`."""
    counts = (
        documents.select("lang", "text")
        .dropna()
        .mapInArrow(_count_trigrams, "lang string, bucket long, n long")
    )
    totals = (
        counts.groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .limit(MAX_LANGUAGES * HASH_BUCKETS + 1)
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist()) or [UNKNOWN]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages.")
    count_matrix = np.full((len(languages), HASH_BUCKETS), 0.1)
    lang_idx = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    count_matrix[lang_idx, totals["bucket"].to_numpy()] += totals["n"].to_numpy()
    return TrigramModel(
        languages,
        np.log(count_matrix / count_matrix.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
    )


@stored
def identify_languages(
    pages: DataFrame, model: TrigramModel, smoothing: float = 4.0
) -> DataFrame:
    """Predict the most likely `lang` and its `confidence` for each row of `pages` (`page_id`, `url`, `html`).

    The output also includes the `host`, the `declared` language, and `text_lang`, the text-only prediction. At each
    level (host, domain, suffix), the parent prior has the weight of `smoothing` pages. Each page is excluded from
    its own prior.

    Pages are scored in full, after removing scripts, styles and navigation. Missing signals are omitted from the
    product: a null or empty `html` leaves only the URL, and a null `url` falls back to the crawl-wide prior. A
    declared language unknown to the model is ignored. Ties are broken alphabetically. Duplicate rows are each counted
    and returned, a null `page_id` is passed through, and other columns are dropped.
    """
    n_languages = len(model.languages)
    labels = lit(list(model.languages))
    signals = store(_extract_language_signals(pages, model))
    has_text = array_min("of_text") < 0
    signals = signals.withColumn(
        "vote", when(has_text, _softmax(col("of_text"))).otherwise(col("of_text"))
    )

    host_votes = store(_sum_votes(signals, n_languages, "suffix", "domain", "host"))
    priors = _compute_host_priors(host_votes, model.languages, smoothing)
    rows = join_skewed(signals, priors, "host")
    prior = _smooth_votes(col("of_host"), col("vote"), col("above"), smoothing)
    prior = when(col("host") == "", col("of_crawl")).otherwise(prior)
    context_log_probs = zip_with(
        prior,
        _declaration_likelihoods(signals, model.languages),
        lambda a, b: log(a * b),
    )
    rows = rows.withColumn(
        "posterior",
        _softmax(zip_with("of_text", context_log_probs, lambda a, b: a + b)),
    )

    def get_top_language(scores_col: str) -> Column:
        return labels[array_position(scores_col, array_max(scores_col)).cast("int") - 1]

    return rows.select(
        "page_id",
        get_top_language("posterior").alias("lang"),
        array_max("posterior").alias("confidence"),
        when(has_text, get_top_language("of_text")).alias("text_lang"),
        "declared",
        nullif("host", lit("")).alias("host"),
    )


def _extract_language_signals(pages: DataFrame, model: TrigramModel) -> DataFrame:
    host = btrim(
        regexp_extract(lower(trim(coalesce("url", lit("")))), _HOST_PATTERN, 1),
        lit("."),
    )
    declared = coalesce(
        *(
            nullif(regexp_extract("html", pattern, 1), lit(""))
            for pattern in _DECLARATION_PATTERNS
        )
    )
    return pages.select(
        "page_id",
        host.alias("host"),
        coalesce(nullif(regexp_extract(host, _DOMAIN_PATTERN, 1), lit("")), host).alias(
            "domain"
        ),
        substring_index(host, ".", -1).alias("suffix"),
        lower(declared).alias("declared"),
        model.log_likelihoods(
            pages.sparkSession, regexp_replace("html", _BOILERPLATE_PATTERN, " ")
        ).alias("of_text"),
    )


def _compute_host_priors(
    host_votes: DataFrame, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Return each `host`'s votes (`of_host`), its parent prior (`above`), and the crawl-wide prior (`of_crawl`)."""
    n_languages = len(languages)
    crawl_votes = lit(
        [total or 0.0 for total in _sum_votes(host_votes, n_languages).first()["vote"]]
    )
    uniform = lit([1 / n_languages] * n_languages)
    zeros = lit([0.0] * n_languages)
    country_mask = array(
        *(
            col("suffix").isin(COUNTRY_SUFFIXES.get(lang, "").split())
            for lang in languages
        )
    )
    weight = array_contains(country_mask, True).cast("double") * _COUNTRY_SHARE
    background_prior = _smooth_votes(crawl_votes, col("vote"), uniform, smoothing)
    suffix_prior = zip_with(
        background_prior,
        country_mask,
        lambda prob, is_dominant: (1 - weight) * prob
        + weight * is_dominant.cast("double"),
    )

    level = _sum_votes(host_votes, n_languages, "suffix").withColumn(
        "above", suffix_prior
    )
    for parent_key, children in (
        "suffix",
        _sum_votes(host_votes, n_languages, "suffix", "domain"),
    ), ("domain", host_votes):
        parents = level.select(
            parent_key, col("vote").alias("of_parent"), col("above").alias("base")
        )
        parent_prior = _smooth_votes(
            col("of_parent"), col("vote"), col("base"), smoothing
        )
        level = join_skewed(children, parents, parent_key).withColumn(
            "above", parent_prior
        )
    crawl_prior = _smooth_votes(crawl_votes, zeros, uniform, smoothing)
    return level.select(
        "host", col("vote").alias("of_host"), "above", crawl_prior.alias("of_crawl")
    )


def _declaration_likelihoods(signals: DataFrame, languages: Sequence[str]) -> Column:
    """Return P(declared | language) for each language, evaluated at the page's `declared` value."""
    n_languages = len(languages)
    counts = _TRUSTED_DECLARATIONS * np.eye(n_languages) + 1 / n_languages
    for declared, votes in _sum_votes(
        signals.filter(col("declared").isin(list(languages))), n_languages, "declared"
    ).collect():
        counts[languages.index(declared)] += votes
    likelihoods = map_from_arrays(
        lit(list(languages)), lit((counts / counts.sum(axis=0)).tolist())
    )
    return coalesce(try_element_at(likelihoods, "declared"), lit([1.0] * n_languages))


def _sum_votes(rows: DataFrame, n_languages: int, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        array(*(F.sum(col("vote")[i]) for i in range(n_languages))).alias("vote")
    )


def _smooth_votes(
    votes: Column, excluded_votes: Column, prior: Column, smoothing: float
) -> Column:
    """Return the language distribution of `votes` minus `excluded_votes`, Dirichlet-smoothed towards `prior`."""
    remaining_votes = zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )
    return _normalize_weights(
        zip_with(remaining_votes, prior, lambda count, prob: count + smoothing * prob)
    )


def _softmax(scores: Column) -> Column:
    def exp_shifted(values: Column) -> Column:
        return zip_with(
            values,
            array_repeat(array_max(values), size(values)),
            lambda a, b: exp(a - b),
        )

    return _normalize_weights(let(scores, exp_shifted))


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(values, lambda x: x / total),
        )

    return let(weights, divide_by_sum)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of the trigram centred on each letter byte."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    letters = _LETTER_TABLE[np.insert(data, offsets, _SPACE_BYTE)]
    is_letter = letters[1:-1] != _SPACE_BYTE
    buckets = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[
        is_letter
    ] * np.uint32(0x9E3779B1) >> 16
    return (
        buckets,
        np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets) + 1)[:-1][
            is_letter
        ],
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = sum(
                np.bincount(_hash_trigrams(chunk)[0], minlength=HASH_BUCKETS)
                for (chunk,) in chunks(texts)
            )
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                [pa.repeat(language, len(buckets)), buckets, counts[buckets]],
                ["lang", "bucket", "n"],
            )
