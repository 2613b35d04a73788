"""Index the tags in a batch of HTML pages. `ratemill.functions.html` uses the index to select elements."""

import re
from collections.abc import Callable
from functools import cached_property
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Elements that never have content.
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Containers whose children may omit their end tags. An unclosed child ends where the container's next child starts,
# unless that one belongs to a group listed earlier here and is therefore nested inside it.
OPTIONAL_END_TAGS = {
    "table": ["td th", "tr", "thead tbody tfoot"],
    "ul ol menu": ["li"],
    "dl": ["dt dd"],
    "select": ["option", "optgroup"],
}

_SCRIPT_STYLE_PATTERN = "|".join(
    rf"<{name}[\s/>].*?(?:</{name}\s*>|$)" for name in ("script", "style")
)
_HIDDEN_CONTENT_PATTERN = rf"(?is)<!--.*?(?:-->|$)|<[!?][^>]*>?|{_SCRIPT_STYLE_PATTERN}"
_BRACKET_IN_ATTRIBUTE_PATTERN = r"""<[a-zA-Z][^>]*=\s*(?:"[^"]*[<>]|'[^']*[<>])"""
_START_TAG_PATTERN = r"""<([a-z](?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)"""
_ATTRIBUTE_PATTERN = (
    r"""(?<=[\s/"'])([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)


class TagIndex:
    """Index of all tags in a batch of pages, in document order. An element spans from its start tag to its `ends` entry.

    Tags are dictionary-encoded, so each distinct tag string in `spellings` is parsed only once. `texts` holds the
    text that follows each tag. Every page is wrapped in a synthetic root element, whose index is in `page_starts`.
    """

    def __init__(self, pages: pa.Array):
        tags, texts, self.page_starts = _tokenize_pages(_strip_hidden_content(pages))
        self.texts = _rewrite(texts, pc.match_substring(texts, "&"), unescape)
        encoded = tags.dictionary_encode()
        self.spellings = encoded.dictionary
        self.spelling = encoded.indices.to_numpy()

        self._names = pc.ascii_lower(
            pc.extract_regex(self.spellings, r"</?(?P<name>[^\s/>]+)").field("name")
        )
        self._is_start = np.asarray(
            pc.match_substring_regex(self.spellings, r"(?s)^<[^/].*>$")
        )
        is_empty = pc.or_(
            pc.is_in(self._names, pa.array(VOID_TAGS)),
            pc.ends_with(self.spellings, "/>"),
        )
        depth_change = np.select(
            [np.asarray(is_empty), self._is_start], [0, 1], -1
        ).astype(np.int8)
        names = self._names.dictionary_encode().take(self.spelling)
        self.ends = _match_end_tags(
            names, depth_change[self.spelling], self.page_starts
        )

    def start_tags(
        self, name: str | None = None, css_class: str | None = None
    ) -> np.ndarray:
        """Return the indices of the start tags with the given name and class."""
        mask = self._is_start.copy()
        if name:
            mask &= np.asarray(pc.equal(self._names, name))
        if css_class:
            mask &= np.asarray(pc.match_substring(self.spellings, css_class))
            candidates = self.spellings.filter(mask).to_pylist()
            mask[mask] = [
                css_class in attributes(tag).get("class", "").split()
                for tag in candidates
            ]
        return np.flatnonzero(mask[self.spelling])

    @cached_property
    def parents(self) -> np.ndarray:
        """The index of each start tag's parent element. A page root is its own parent."""
        starts = self.start_tags()
        parents = np.arange(len(self.ends))
        parents[starts] = _find_innermost_elements(starts, self.ends, around=starts)
        parents[self.page_starts] = self.page_starts
        return parents


def attributes(tag: str) -> dict[str, str]:
    """Parse a start tag's attributes, keyed by lowercase name. For duplicate names, keep the first value."""
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(re.findall(_ATTRIBUTE_PATTERN, tag))
    }


def _strip_hidden_content(pages: pa.Array) -> pa.Array:
    """Remove comments, declarations, scripts and styles, and escape angle brackets in attribute values."""

    def escape_brackets(match: re.Match) -> str:
        return (
            "<" + match[1].replace("<", "&lt;").replace(">", "&gt;")
            if match[1]
            else match[0]
        )

    has_brackets = pc.match_substring_regex(pages, _BRACKET_IN_ATTRIBUTE_PATTERN)
    escaped = _rewrite(
        pages,
        has_brackets,
        lambda page: re.sub(
            f"{_HIDDEN_CONTENT_PATTERN}|{_START_TAG_PATTERN}", escape_brackets, page
        ),
    )
    return pc.replace_substring_regex(escaped, _HIDDEN_CONTENT_PATTERN, "")


def _tokenize_pages(pages: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the pages' tags, the text that follows each tag, and the index of each page's root tag."""
    wrapped = pc.binary_join_element_wise("<page>", pages, "")
    _, offsets_buffer, data_buffer = wrapped.buffers()
    page_offsets = np.frombuffer(offsets_buffer, np.int32, len(wrapped) + 1)
    data = np.frombuffer(data_buffer, np.uint8, page_offsets[-1])

    open_brackets = np.flatnonzero(data[:-1] == ord("<"))
    first_chars = data.take(
        open_brackets + 1 + (data[open_brackets + 1] == ord("/")), mode="clip"
    )
    is_letter = np.array([bytes([code]).isalpha() for code in range(256)])
    tag_starts = open_brackets[is_letter[first_chars]]
    tag_ends = np.append(np.flatnonzero(data == ord(">")) + 1, len(data))
    text_starts = np.minimum(
        tag_ends[tag_ends.searchsorted(tag_starts + 1)],
        np.append(tag_starts[1:], len(data)),
    )

    token_offsets = np.append(
        np.column_stack([tag_starts, text_starts]), len(data)
    ).astype(np.int32)
    tokens = pa.StringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), data_buffer
    )
    return tokens[0::2], tokens[1::2], tag_starts.searchsorted(page_offsets[:-1])


def _rewrite(
    texts: pa.Array, mask: pa.Array, transform: Callable[[str], str]
) -> pa.Array:
    """Apply a Python function to the few texts selected by `mask`, once per distinct value."""
    encoded = texts.filter(mask).dictionary_encode()
    replacements = pa.array(
        [transform(text) for text in encoded.dictionary.to_pylist()], pa.string()
    )
    return (
        pc.replace_with_mask(texts, mask, replacements.take(encoded.indices))
        if len(replacements)
        else texts
    )


def _match_end_tags(
    names: pa.DictionaryArray, depth_change: np.ndarray, page_starts: np.ndarray
) -> np.ndarray:
    """Match each start tag to the next end tag with the same name, page and nesting depth."""
    codes = names.indices.to_numpy()
    n_tags = len(names)
    is_start = depth_change > 0
    is_end = depth_change < 0
    page_ends = np.append(page_starts[1:], n_tags)
    page = np.repeat(page_starts, page_ends - page_starts)
    by_name = _stable_argsort(codes)
    by_name = by_name[depth_change[by_name] != 0]
    by_depth = by_name[
        _stable_argsort(depth_change[by_name].cumsum() + is_end[by_name])
    ]
    start, end = by_depth[:-1], by_depth[1:]
    is_pair = (
        is_start[start]
        & is_end[end]
        & (codes[start] == codes[end])
        & (page[start] == page[end])
        & (start < end)
    )

    next_tag = np.arange(1, n_tags + 1)
    ends = np.where(is_start, -1, next_tag)
    ends[start[is_pair]] = end[is_pair]
    ends[page_starts] = page_ends

    # An unclosed element ends with its enclosing element, or at the latest with its page.
    is_unclosed = ends < 0
    ends[is_unclosed] = ends[
        _find_innermost_elements(
            np.flatnonzero(is_start & ~is_unclosed),
            ends,
            around=np.flatnonzero(is_unclosed),
        )
    ]

    auto_closed = _apply_optional_end_tags(
        names,
        np.flatnonzero(is_start & np.isin(page, page[is_unclosed])),
        is_unclosed,
        page_starts,
        ends,
    )
    if len(auto_closed):
        is_unclosed[auto_closed] = False
        enclosing = _find_innermost_elements(
            np.flatnonzero(is_start & ~is_unclosed),
            ends,
            around=np.flatnonzero(is_unclosed),
        )
        ends[is_unclosed] = np.minimum(ends[is_unclosed], ends[enclosing])
    return np.maximum(ends, next_tag)


def _apply_optional_end_tags(
    names: pa.DictionaryArray,
    starts: np.ndarray,
    is_unclosed: np.ndarray,
    page_starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Close elements in `starts` per `OPTIONAL_END_TAGS`, updating `ends` in place, and return the ones closed."""

    def has_name(tag_names: str, indices: np.ndarray) -> np.ndarray:
        return np.asarray(pc.is_in(names.take(indices), pa.array(tag_names.split())))

    auto_closed = [np.zeros(0, int)]
    for container, groups in OPTIONAL_END_TAGS.items():
        children = starts[has_name(" ".join(groups), starts)]
        if not is_unclosed[children].any():
            continue
        container_ids = _find_innermost_elements(
            np.union1d(starts[has_name(container, starts)], page_starts),
            ends,
            around=children,
        )
        order = container_ids.argsort(kind="stable")
        order = order[~np.isin(container_ids[order], page_starts)]
        children = children[order]
        container_ids = container_ids[order]
        for group in groups:
            in_group = has_name(group, children)
            to_close = np.flatnonzero(
                (in_group & is_unclosed[children])[:-1] & (np.diff(container_ids) == 0)
            )
            ends[children[to_close]] = np.minimum(
                ends[children[to_close]], children[to_close + 1]
            )
            auto_closed.append(children[to_close])
            children = children[~in_group]
            container_ids = container_ids[~in_group]
    return np.concatenate(auto_closed)


def _find_innermost_elements(
    starts: np.ndarray, ends: np.ndarray, around: np.ndarray
) -> np.ndarray:
    """Return the innermost enclosing element among `starts` for each tag in `around`."""
    size = len(ends) + 1
    depth = (
        np.bincount(starts + 1, minlength=size)
        - np.bincount(ends[starts], minlength=size)
    ).cumsum()
    by_depth = np.sort(depth[starts] * size + starts)
    return (
        by_depth[by_depth.searchsorted((depth[around] - 1) * size + around) - 1] % size
    )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Run a stable argsort in the narrowest dtype that fits, which lets NumPy use radix sort."""
    shifted = values - values.min()
    return shifted.astype(np.min_scalar_type(shifted.max())).argsort(kind="stable")
