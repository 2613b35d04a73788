"""Test licence detection on synthetic documents."""

import textwrap
from importlib.resources import files

from ratemill.llm import queries
from ratemill.llm.licence_texts import LICENCE_TEXTS
from ratemill.llm.licences import scan_licences
from tests.llm.support import read_sample_rows, table
from tests.support import collect_sorted_rows


def test_matches_reformatted_licences_but_not_modified_terms(spark):
    def format_as_comment(text: str) -> str:
        paragraphs = (
            text.upper()
            .replace("LICENSE ", "LICENCE ")
            .replace("\n1. ", "\n(a) ")
            .split("\n")
        )
        lines = [
            line
            for paragraph in paragraphs
            for line in textwrap.wrap(paragraph, 47, break_long_words=False)
        ]
        return "\r\n * ".join(
            ["/* Copyright (c) 2031 Some One", "All rights reserved.", *lines]
        ).replace('"', "“")

    rows = [
        (doc_id, format_as_comment(text))
        for doc_id, text in enumerate(LICENCE_TEXTS.values())
    ]
    rows += [(100, f"The MIT License (MIT)\n\n© Some One\n\n{LICENCE_TEXTS['MIT']}")]
    rows += [
        (101, LICENCE_TEXTS["MIT"].replace("free of charge", "for a fee")),
        (102, LICENCE_TEXTS["MIT"] + " Do no evil."),
    ]
    assert collect_sorted_rows(
        scan_licences(table(spark, rows)), "doc_id", "is_licence", "licences"
    ) == [
        *((doc_id, True, [licence]) for doc_id, licence in enumerate(LICENCE_TEXTS)),
        (100, True, ["MIT"]),
        (101, False, []),
        (102, False, []),
    ]


def test_matches_full_text_of_long_licences_but_not_modified_terms(spark):
    spdx_ids = {
        name: [name] for name in ("Apache-2.0", "CC0-1.0", "MPL-2.0", "Unlicense")
    }
    spdx_ids |= {name: [f"{name}-only"] for name in ("GPL-2.0", "LGPL-3.0")}
    spdx_ids["GPL-3.0"] = ["GPL-3.0-only", "GPL-3.0-or-later"]
    texts = {
        name: (files("ratemill.llm") / "licence_files" / f"{name}.txt").read_text(
            "utf-8"
        )
        for name in spdx_ids
    }
    apache_text = texts["Apache-2.0"]
    variants = [
        *texts.items(),
        *((name, textwrap.indent(text.upper(), "# ")) for name, text in texts.items()),
    ]
    # The copyright owner and the extra clause are fictional.
    variants += [
        (
            "Apache-2.0",
            apache_text.replace("[yyyy] [name of copyright owner]", "2031 Some One"),
        )
    ]
    variants += [
        ("Apache-2.0", apache_text.partition("APPENDIX")[0]),
        ("Unlicense", f"The Unlicense\n{texts['Unlicense']}"),
    ]
    documents = [text for _, text in variants] + [
        f"{text}\nDo no evil." for text in texts.values()
    ]
    matched_df = scan_licences(table(spark, enumerate(documents))).filter("is_licence")
    assert collect_sorted_rows(matched_df, "doc_id", "licences") == [
        (doc_id, spdx_ids[name]) for doc_id, (name, _) in enumerate(variants)
    ]


def test_reports_line_ranges_of_notices_and_headers_but_ignores_mentions(spark):
    text = (
        f"{LICENCE_TEXTS['MPL-2.0']}\n\nIt was never released under the MIT License.\n"
        + "filler\n" * 100_000
    )
    (row,) = scan_licences(
        table(spark, [(1, text + "# SPDX-License-Identifier: Apache-2.0")])
    ).collect()
    assert not row.is_licence and row.matches == [
        (0, 2, "MPL-2.0"),
        (100_004, 1, "Apache-2.0"),
    ]


def test_handles_edge_case_rows_with_custom_catalogue(spark):
    custom_licences = [
        ("A", "Use it & enjoy"),
        ("B", "use it and enjoy!"),
        ("Blank", "--"),
        ("Null", None),
        (None, "nameless"),
    ]
    catalogue_df = table(spark, custom_licences, "licence string, text string")
    rows = [
        (1, None),
        (2, ""),
        (3, "nameless"),
        (4, "Use it, and enjoy."),
        (4, "Use it, and enjoy."),
        (None, "x"),
    ]
    actual = collect_sorted_rows(
        scan_licences(table(spark, rows), catalogue_df), "doc_id", "licences"
    )
    assert actual == [(1, []), (2, []), (3, []), (4, ["A", "B"]), (None, [])]
    assert scan_licences(table(spark, []), catalogue_df).isEmpty()
    assert (
        scan_licences(table(spark, rows), catalogue_df.limit(0))
        .filter("size(licences) > 0")
        .isEmpty()
    )


def test_detects_notices_in_sample_documents(spark, sample_dir):
    notices = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }
    documents = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, sorted(map(notices.get, notices.keys() & (text or "").split("\n"))))
        for doc_id, text in documents
    ]
    assert (
        collect_sorted_rows(
            queries.document_licences(spark, sample_dir), "doc_id", "licences"
        )
        == expected
    )
