"""Select elements from HTML pages, which Spark has no built-in function for.

`html_udf` turns a function that extracts values from a page into a column function:

    @html_udf("array<array<string>>")
    def table_rows(page: Elements) -> pa.Array:
        return page.find("tr").each(lambda row: row.find("td").each(Elements.text))

The function is written as if for a single page, but each step is vectorized over an Arrow batch, which
is several times faster than regular expressions in the JVM. Tag and attribute names are case-insensitive.
Comments, scripts and styles are ignored.
"""

import math
from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ratemill.functions.html_tags import TagIndex, attributes
from ratemill.functions.text import WHITE_SPACE

# Indexing the tags takes about ten times the pages' size in memory, so large batches are parsed in chunks.
MAX_CHUNK_BYTES = 4 << 20


class Elements:
    """Elements selected from a batch of pages. `offsets` groups them by the context element they were selected from."""

    def __init__(self, tags: TagIndex, starts: np.ndarray, offsets: np.ndarray):
        self._tags = tags
        self._starts = starts
        self._offsets = offsets

    @classmethod
    def of_pages(cls, pages: pa.Array) -> "Elements":
        """Return one root element per page. Null pages are treated as empty."""
        tags = TagIndex(pages.cast(pa.string()).fill_null(""))
        return cls(tags, tags.page_starts, np.arange(len(pages) + 1))

    def find(self, name: str | None = None, css_class: str | None = None) -> "Elements":
        """Select each element's descendants with the given tag name and class, in document order."""
        candidates = self._tags.start_tags(name, css_class)
        return self._slices(
            candidates,
            *candidates.searchsorted([self._starts + 1, self._tags.ends[self._starts]])
        )

    def earlier_siblings(self, name: str) -> "Elements":
        """Select each element's preceding siblings with the given tag name."""
        parents = self._tags.parents
        n_tags = len(self._tags.ends)
        candidates = self._tags.start_tags(name)
        sort_keys = np.sort(parents[candidates] * n_tags + candidates)
        parent_keys = parents[self._starts] * n_tags
        return self._slices(
            sort_keys % n_tags,
            *sort_keys.searchsorted([parent_keys, parent_keys + self._starts])
        )

    def parent(self) -> "Elements":
        return Elements(self._tags, self._tags.parents[self._starts], self._offsets)

    def where(self, mask: np.ndarray) -> "Elements":
        return Elements(
            self._tags, self._starts[mask], np.append(0, mask.cumsum())[self._offsets]
        )

    def is_inside(self, containers: "Elements") -> np.ndarray:
        """Return whether each element is a descendant of any of `containers`, which must be in document order."""
        max_ends = np.maximum.accumulate(
            np.append(0, self._tags.ends[containers._starts])
        )
        return max_ends[containers._starts.searchsorted(self._starts)] > self._starts

    def has_class(self, css_class: str) -> np.ndarray:
        """Return whether each element's class list contains `css_class`."""
        return np.isin(self._starts, self._tags.start_tags(css_class=css_class))

    def has_attribute(self, name: str) -> np.ndarray:
        return np.asarray(self.attribute(name).is_valid())

    def is_exactly(self, name: str, class_attribute: str) -> np.ndarray:
        """Return whether each element has the given tag name and exactly this class attribute."""
        same_class = pc.equal(self.attribute("class"), class_attribute).fill_null(False)
        return np.asarray(same_class) & np.isin(
            self._starts, self._tags.start_tags(name)
        )

    def attribute(self, name: str) -> pa.Array:
        """Return the attribute's value for each element, or null if it is missing."""
        tag_codes, inverse = np.unique(
            self._tags.spelling[self._starts], return_inverse=True
        )
        values = [
            attributes(tag).get(name)
            for tag in self._tags.spellings.take(tag_codes).to_pylist()
        ]
        return pa.array(values, pa.string()).take(inverse)

    def text(self) -> pa.Array:
        """Return each element's trimmed text content, with entities decoded."""
        indices, offsets = _expand_ranges(self._starts, self._tags.ends[self._starts])
        text_nodes = pa.ListArray.from_arrays(offsets, self._tags.texts.take(indices))
        return pc.utf8_trim(pc.binary_join(text_nodes, ""), WHITE_SPACE)

    def each(self, extract: Callable[["Elements"], pa.Array]) -> pa.Array:
        """Extract a value from every element and return one list per context element."""
        return pa.ListArray.from_arrays(self._offsets, extract(self))

    def first(self, extract: Callable[["Elements"], pa.Array]) -> pa.Array:
        """Like `each`, but return only the first value of each list, or null if it is empty."""
        return extract(self).take(pa.array(self._offsets[:-1], mask=self.count() == 0))

    def count(self) -> np.ndarray:
        """Return the number of matches per context element."""
        return np.diff(self._offsets).astype(np.int32)

    def _slices(
        self, candidates: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> "Elements":
        indices, offsets = _expand_ranges(starts, stops)
        return Elements(self._tags, candidates[indices], offsets)


def html_udf(
    return_type: str,
) -> Callable[[Callable[[Elements], pa.Array]], Callable[[Column | str], Column]]:
    """Wrap a function that extracts one value per page as an Arrow UDF over a text column."""

    def decorator(
        extract: Callable[[Elements], pa.Array],
    ) -> Callable[[Column | str], Column]:
        def read_pages(pages: pa.Array) -> pa.Array:
            step = math.ceil(len(pages) / (1 + pages.nbytes // MAX_CHUNK_BYTES))
            return pa.concat_arrays(
                [
                    extract(Elements.of_pages(pages[i : i + step]))
                    for i in range(0, len(pages), step)
                ]
            )

        @wraps(extract)
        def wrapper(page: Column | str) -> Column:
            # Marked nondeterministic only to keep the optimizer from duplicating the UDF call in filters.
            return arrow_udf(read_pages, return_type).asNondeterministic()(page)

        return wrapper

    return decorator


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine the named arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of the ranges `[start, stop)` and the offsets that delimit them."""
    offsets = np.append(0, (stops - starts).cumsum())
    return (
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts),
        offsets,
    )
