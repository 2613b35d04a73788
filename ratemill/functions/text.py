"""Decode landed bytes and clean the resulting text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    decode,
    lit,
    lower,
    make_valid_utf8,
    startswith,
    substr,
    translate,
    when,
)

from ratemill.functions.expressions import built_once, column

# The code points with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
)
_WHITE_SPACE_CODES += (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Charset aliases that publishers use for the Cyrillic Windows code page.
CYRILLIC_CHARSETS = ("windows-1251", "cp1251")

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Unlike `trim`, this also removes non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return when(~is_blank(text), trim_whitespace(text))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return ~coalesce(column(text).rlike(r"\P{IsWhite_Space}"), lit(False))


@built_once
def decode_body(body: Column | str, charset: Column | str) -> Column:
    """Read bytes as Windows-1251 if `charset` says so, else as UTF-8.

    Never fails: invalid bytes become U+FFFD, a leading byte order mark is dropped and null is empty.
    """
    content = coalesce(body, lit(b""))
    # Spark decodes Windows-1251 only under a legacy setting, so decode as Latin-1 and translate the characters.
    high_bytes = bytes(range(0x80, 0x100))
    cp1251_text = translate(
        decode(content, "ISO-8859-1"),
        high_bytes.decode("latin-1"),
        high_bytes.decode("cp1251", errors="replace"),
    )
    bom = BYTE_ORDER_MARK.encode()
    without_bom = when(
        startswith(content, lit(bom)), substr(content, lit(len(bom) + 1))
    )
    utf8_text = make_valid_utf8(without_bom.otherwise(content).cast("string"))
    return when(lower(charset).isin(*CYRILLIC_CHARSETS), cp1251_text).otherwise(
        utf8_text
    )
