"""Encode full texts as token ids using a Hugging Face `tokenizers` file."""

import json
import os
from collections.abc import Iterator
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from ratemill.llm.batches import (
    ArrowWordCache,
    LazyBroadcast,
    map_texts,
    get_bytes_and_offsets,
)

# Token ids are serialized as little-endian uint32 values, the binary format that data loaders memory-map.
ID_BYTES = 4

_WORDS_PER_CALL = 128

# UTF-8 lead bytes of all Unicode whitespace characters, plus the other ASCII control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path on the submitting machine. The directory defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Encode each text as token ids without adding special tokens. A null text produces no ids."""
    encoder = LazyBroadcast(
        spark, _CachingEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return map_texts(text, lambda texts: encoder.get().encode(texts), "binary")


class _CachingEncoder:
    """Splits texts at pre-tokenizer boundaries and caches each word's token ids to avoid re-encoding it."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_before = _build_word_start_mask(json.loads(tokenizer_json))
        # A byte-level vocabulary represents each byte as one character. Added tokens are stored verbatim.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self._ids_of = ArrowWordCache(self._encode_words)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = get_bytes_and_offsets(texts)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets[self._cuts_before[data[space_offsets + 1]]]] = True
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return _to_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        ).cast(pa.binary())

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode(errors="replace") for word in words]
        batch_mask = [
            len(word) > 1 and word[0] == ord(" ") and self._cuts_before[word[1]]
            for word in words
        ]
        batch_ids = self._encode_jointly(list(compress(texts, batch_mask)))
        return [
            next(batch_ids) if in_batch else self._encode(text).tobytes()
            for text, in_batch in zip(texts, batch_mask)
        ]

    def _encode_jointly(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in concatenated batches to reduce tokenizer calls. Each word must start at a token boundary."""
        batches = (
            "".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.concatenate(list(map(self._encode, batches)))
        _, word_offsets = get_bytes_and_offsets(pa.array(words, pa.large_string()))
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, "right"
        )
        yield from _to_binary_array(ids, token_offsets * ID_BYTES).to_numpy(
            zero_copy_only=False
        )

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


def _build_word_start_mask(tokenizer_config: dict) -> np.ndarray:
    """Return a mask of the byte values for which a preceding space always starts a new token.

    This is guaranteed only for plain byte-level tokenizers. For all others the mask is all false, so texts are
    not split.
    """
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    added_tokens = tokenizer_config["added_tokens"]
    is_plain_byte_level = (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
    mask = np.full(256, is_plain_byte_level)
    mask[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    return mask


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
