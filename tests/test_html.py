"""Tests for element selection on synthetic pages, checked against hand-written results and Python's HTML parser."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.functions.html import Elements
from ratemill.operators.layouts import cell_texts
from tests.awkward_tables import HTML_NOISE
from tests.plain_model import TreeBuilder


def parse_pages(*texts: str | None) -> Elements:
    return Elements.of_pages(pa.array(texts, pa.string()))


def extract_rows(*texts: str | None) -> list:
    return parse_pages(*texts).find("tr").each(cell_texts).to_pylist()


@pytest.mark.parametrize(
    ("page", "rows"),
    [
        (None, []),
        (
            "<TR><TH>h</TH></TR><tr><Td NOWRAP>&nbsp;1<b>0</b> &amp; 2&#160;</tD><td></td></tr>",
            [[], ["10 & 2", ""]],
        ),
        (
            "<!-- <tr><td>a</td></tr> --><script>'<tr>'</script><style>tr{}</style><tr><td>b</td></tr>",
            [["b"]],
        ),
        ('<tr><td title="</td><td>">a < b</td></tr>', [["a < b"]]),
        ("<tr><td>&amp;lt; &<b></b>amp;</td></tr>", [["&lt; &amp;"]]),
        (
            "<tr><td>a<table><tr><td>b</td></tr></table>c</td></tr>",
            [["abc", "b"], ["b"]],
        ),
        (
            "<tr><td>a<table><tr><td>b</td></tr><tr><td>cut",
            [["abcut", "b", "cut"], ["b"], ["cut"]],
        ),
        ("<tr><td>a</td><td cla", [["a"]]),
        ("<tr><td>a<!-- never closed </td><td>b", [["a"]]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", [["a", "b"], ["c"]]),
        ("</td></tr><track><tr><td>a</td></tr></tr>", [["a"]]),
    ],
)
def test_extracts_rows_and_cells(page, rows):
    assert extract_rows(page) == [rows]


def test_parses_deeply_nested_elements():
    page = "<div class=row>a" * 500 + "</div>" * 500 + "b"
    assert parse_pages(page).find("div", "row").text().to_pylist() == [
        "a" * depth for depth in range(500, 0, -1)
    ]


@pytest.mark.parametrize("n_rows", [1, 85, 86, 5000])
def test_parses_table_without_end_tags_at_any_length(n_rows):
    assert extract_rows("<table>" + "<tr><td><b>a<td>b" * n_rows) == [
        [["a", "b"]] * n_rows
    ]


def test_implied_end_tags_are_scoped_to_their_container():
    assert extract_rows(
        "<table><tr><td>a<table><tr><td>b<td>c</table>d<th>e<tbody><tr><td>f"
    ) == [[["abcd", "b", "c"], ["b", "c"], ["f"]]]
    assert parse_pages("<ul><li>a<ol><li>b<li>c</ol><li>d</ul>e").find(
        "li"
    ).text().to_pylist() == ["abc", "b", "c", "d"]


@pytest.mark.parametrize("n_wrappers", [1, 255, 256, 5000])
def test_unclosed_elements_close_at_end_of_page(n_wrappers):
    page = (
        "<div>" * n_wrappers
        + "<div class=row><div class=rate>1</div></div><div class=row><div class=rate>2</div>"
    )
    rates = (
        parse_pages(page)
        .find(css_class="row")
        .each(lambda row: row.find(css_class="rate").each(Elements.text))
    )
    assert rates.to_pylist() == [[["1"], ["2"]]]


@st.composite
def elements(draw, content):
    tag = draw(st.sampled_from(["tr", "td", "TD", "div", "span"]))
    attributes = draw(
        st.sampled_from(
            ["", ' class="a"', " CLASS='b a'", " class=ab", ' x=">" class=a class=b']
        )
    )
    return f"<{tag}{attributes}>{''.join(draw(st.lists(content, max_size=4)))}</{tag.lower()}>"


@st.composite
def well_nested_pages(draw):
    page = draw(
        st.recursive(
            st.sampled_from(["x", " ", "я&nbsp;", "<td/>", *HTML_NOISE]),
            elements,
            max_leaves=25,
        )
    )
    end_tag_offsets = [
        offset for offset in range(len(page)) if page.startswith(("</t", "</d"), offset)
    ]
    return page[: draw(st.sampled_from([len(page), *end_tag_offsets]))]


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(st.lists(well_nested_pages(), min_size=1, max_size=4))
def test_well_nested_pages_match_python_html_parser(texts):
    pages = parse_pages(*texts)
    trees = [TreeBuilder(text).root for text in texts]
    assert extract_rows(*texts) == [
        [row.texts("td") for row in tree.find("tr")] for tree in trees
    ]
    assert pages.find(css_class="a").each(Elements.text).to_pylist() == [
        tree.texts(None, "a") for tree in trees
    ]

    spans = [span for tree in trees for span in tree.find("span")]
    preceding_siblings = [
        span.parent.children()[: span.parent.children().index(span)] for span in spans
    ]
    expected = [
        [node.text() for node in nodes if node.name == "td"]
        for nodes in preceding_siblings
    ]
    assert (
        pages.find("span").earlier_siblings("td").each(Elements.text).to_pylist()
        == expected
    )
    has_row_ancestor = [
        any(node.name == "tr" for node in span.ancestors()) for span in spans
    ]
    assert pages.find("span").is_inside(pages.find("tr")).tolist() == has_row_ancestor


HTML_FRAGMENTS = [
    "<tr>",
    "</tr>",
    "<td>",
    "</td>",
    "<b>",
    "</b>",
    "x",
    "<",
    ">",
    "</",
    "<td a='",
    "<!--",
    "</page>",
    "<page>",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_malformed_page_does_not_affect_other_pages_in_batch(texts):
    assert extract_rows(*texts) == [extract_rows(text)[0] for text in texts]
