"""Test language identification on synthetic pages and on sample pages with language declarations removed."""

import pytest
from pyspark.sql.functions import regexp_replace

from ratemill.llm import queries
from ratemill.llm.language import UNKNOWN, fit_trigrams, identify_languages
from ratemill.llm.tables import read_table
from tests.llm.support import table
from tests.support import collect_sorted_rows

PAGES = "page_id long, url string, html string"
TEXTS = "lang string, text string"
SAMPLE_TEXTS = {
    "de": "Das Wetter ist heute schön und wir gehen mit den Kindern durch die Stadt. ",
    "en": "The weather is fine today and we are walking through the town with the children. ",
    "fr": "Il fait beau aujourd'hui et nous traversons la ville avec les enfants. ",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_trigrams(
        table(
            spark,
            [*SAMPLE_TEXTS.items(), (None, "no language"), ("it", None)] * 3,
            TEXTS,
        )
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    crawl = [
        (f"https://site{n}.example.com/", f"<html lang=en>{SAMPLE_TEXTS['en']}")
        for n in range(60)
    ]
    crawl += [("https://www.zeitung.com/a", SAMPLE_TEXTS["de"])] * 20 + [
        ("http://paris.zeitung.com", SAMPLE_TEXTS["fr"])
    ] * 8
    boilerplate = (
        f"<script>{SAMPLE_TEXTS['en'] * 9}</script><nav>{SAMPLE_TEXTS['en'] * 9}</nav>"
    )
    cases = [
        (
            "fr",
            "https://www.zeitung.com/b",
            f"<html lang='de'>{boilerplate}<p>{SAMPLE_TEXTS['fr']}",
        ),
        ("fr", "https://new.org/", '<HTML LANG="fr-CA"><p>2024'),
        ("de", "https://new.org/", '<meta content="de" http-equiv="Content-Language">'),
        ("fr", "HTTP://user@Paris.Zeitung.com:80/x", None),
        ("de", "https://archive.zeitung.com/", ""),
        ("de", "https://unseen.at/", "<html lang=xx>"),
        ("en", None, None),
        ("de", "not a url", " " * 1_000_000 + SAMPLE_TEXTS["de"]),
    ]
    rows = [(None, *page) for page in crawl] + [
        (page_id, *case[1:]) for page_id, case in enumerate(cases)
    ]
    result = collect_sorted_rows(
        identify_languages(table(spark, rows, PAGES), model),
        "page_id",
        "lang",
        "confidence",
    )
    assert [lang for _, lang, _ in result[: len(cases)]] == [case[0] for case in cases]
    assert len(result) == len(rows) and all(
        1 / 3 <= confidence <= 1 for *_, confidence in result
    )


def test_host_prior_uses_hierarchical_smoothing(spark, model):
    crawl = [("a.x.com", "de")] * 3 + [
        ("b.x.com", "de"),
        ("b.x.com", "en"),
        ("y.com", "en"),
        ("z.org", "fr"),
    ]
    rows = [(1, f"http://{host}", SAMPLE_TEXTS[lang] * 5) for host, lang in crawl] + [
        (0, "http://a.x.com", None)
    ]
    prior = 1 / 3
    for german_count, page_count in (0, 1), (0, 1), (1, 2), (3, 3):
        prior = (german_count + 4 * prior) / (page_count + 4)
    empty_page = (
        identify_languages(table(spark, rows, PAGES), model)
        .filter("page_id = 0")
        .first()
    )
    assert (empty_page.lang, empty_page.text_lang, empty_page.confidence) == (
        "de",
        None,
        pytest.approx(prior),
    )


def test_handles_ties_empty_input_and_empty_model(spark, model):
    single_page_df = table(spark, [(1, None, None)], PAGES)
    assert collect_sorted_rows(identify_languages(single_page_df, model), "lang") == [
        ("de",)
    ]
    assert collect_sorted_rows(
        identify_languages(single_page_df, fit_trigrams(table(spark, [], TEXTS))),
        "lang",
    ) == [(UNKNOWN,)]
    assert identify_languages(table(spark, [], PAGES), model).isEmpty()


def test_identifies_sample_page_languages_without_declarations(spark, sample_dir):
    corpus_df = queries.corpus_languages(spark, sample_dir)
    declared = dict(
        collect_sorted_rows(corpus_df.dropna(subset="page_id"), "page_id", "declared")
    )
    assert (
        corpus_df.count()
        == len(declared) + read_table(spark, sample_dir, "documents").count()
    )
    pages_df = read_table(spark, sample_dir, "pages").withColumn(
        "html", regexp_replace("html", "<html[^>]*>", "")
    )
    predictions_df = identify_languages(
        pages_df, fit_trigrams(read_table(spark, sample_dir, "documents"))
    )
    assert sum(
        declared[page_id] == lang
        for page_id, lang in collect_sorted_rows(predictions_df, "page_id", "lang")
    ) >= 0.95 * len(declared)
