"""Test first-fit packing against a linear scan, and round-tripped token ids against the reference tokenizer."""

import os
import random
import tracemalloc
import zlib
from array import array

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratemill.llm import queries, tokens
from ratemill.llm.packing import first_fit, pack_documents, build_padded_sequences
from tests.llm.support import read_sample_rows, table, random_words
from tests.plain_model import group_by
from tests.support import collect_sorted_rows

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "a",
    "The",
    "'s",
    "'",
    "é",
    "1",
    "...",
    "😀",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    bin_usage = [0] * len(lengths)
    for length, placement in zip(lengths, first_fit(lengths, 20), strict=True):
        expected_bin = next(
            i for i, used in enumerate(bin_usage) if used + length <= 20
        )
        assert placement == (expected_bin, bin_usage[expected_bin])
        bin_usage[expected_bin] += length


@needs_tokenizers
@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(name))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(20_000)
    ]
    expected = [
        array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        for text in texts
    ]
    assert (
        tokens._CachingEncoder(tokenizer.to_str()).encode(pa.array(texts)).to_pylist()
        == expected
    )


@needs_tokenizers
def test_encoder_cache_memory_is_bounded():
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(
        tokens.resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
    )
    # The synthetic texts contain no whitespace, so each is a single long word.
    chars = list(map(chr, range(0x4E00, 0x9000)))
    chunks = [
        pa.array(["".join(rng.choices(chars, k=1000)) for _ in range(300)])
        for _ in range(12)
    ]
    encoder = tokens._CachingEncoder(tokenizer.to_str())
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for chunk in [*chunks, chunks[0], chunks[-1]]:
            expected = tokenizer.encode(chunk[7].as_py(), add_special_tokens=False).ids
            assert encoder.encode(chunk)[7].as_py() == array("I", expected).tobytes()
            assert (
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - baseline_bytes
                < 32 << 20
            )
    finally:
        tracemalloc.stop()


@needs_tokenizers
def test_documents_round_trip_through_packed_sequences(spark, spark_at_scale):
    rng = random.Random(2)
    path = tokens.resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
    rows = [
        (doc_id, " ".join(random_words(rng, int(rng.expovariate(0.1)))))
        for doc_id in range(600)
    ]
    rows += [
        (600, None),
        (None, "no id"),
        (601, " ".join(random_words(rng, 5000))),
        (602, "twice"),
        (602, "twice"),
    ]
    packed_df, packed_at_scale_df = (
        pack_documents(table(session, rows), path, 1, 64, group_pieces=500)
        for session in (spark, spark_at_scale)
    )
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(path)
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, pad_id=7, capacity=64).collect()
    }
    assert collect_sorted_rows(packed_at_scale_df) == collect_sorted_rows(packed_df)
    assert sum(piece.length for piece in pieces) > 0.98 * 64 * len(sequences)

    pieces_by_doc = group_by(
        sorted(pieces, key=lambda piece: piece.start), lambda piece: piece.doc_id
    )
    for doc_id, text in rows:
        doc_pieces = pieces_by_doc[doc_id]
        token_ids = [
            token_id
            for piece in doc_pieces
            for token_id in array("I", sequences[piece.sequence_id].ids)[
                piece.offset :
            ][: piece.length]
        ]
        assert token_ids == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ] * rows.count((doc_id, text))
    for row in sequences.values():
        assert list(array("I", row.ids))[sum(row.lengths) :] == [7] * (
            64 - sum(row.lengths)
        )
    assert pack_documents(table(spark, []), path, 1).isEmpty()


@needs_tokenizers
def test_sample_piece_checksums_match_token_ids(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        tokens.resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
    )
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: array(
            "I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
        for doc_id, text in documents
    }
    pieces = [
        (doc_id, start, token_ids[start : start + 2048])
        for doc_id, token_ids in tokens_by_doc.items()
        for start in range(0, len(token_ids), 2048)
    ]
    expected = sorted(
        (doc_id, start, len(piece), zlib.crc32(piece), len(tokens_by_doc[doc_id]))
        for doc_id, start, piece in pieces
    )
    assert [
        row[:5] for row in collect_sorted_rows(queries.packed_pieces(spark, sample_dir))
    ] == expected
