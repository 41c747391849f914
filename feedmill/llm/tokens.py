"""Tokenise text using a `tokenizers` file, with a word-level cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedmill.llm.batches import (
    BATCH_BYTES,
    byte_lengths,
    sizes_to_offsets,
    configure_workers,
    expand_ranges,
    slices,
    get_utf8_buffers,
)

# Bytes of text to encode per batch: large enough to amortise one scan of the word cache.
ENCODING_BYTES = BATCH_BYTES

_MEMORY_BYTES = 32 << 20
# Send uncached words to the tokenizer a few hundred at a time so that they fit in the CPU cache.
_CALL_BYTES = 1 << 11
_WORD_BATCH_SIZE = 1 << 15
_PROBE_TEXT = "It's 12.5, isn't it?\nYes:  two\n\n spaces ;\tÉté à côté.\n1\n'll  \n x  ́e ΟΔΟΣ. 中文 a\r\nb "


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_PRINTABLE = _byte_set(bytes(range(0x21, 0x7F)))
_ALPHANUMERIC = _byte_set(bytes(byte for byte in range(0x80) if chr(byte).isalnum()))
_CLOSING = _byte_set(b".,;:!?\n")
# The excluded bytes are the only ones above 0x20 that can start a whitespace character in UTF-8.
_BEGINS_WORD = (np.arange(256) > 0x20) & ~_byte_set(b"\xc2\xe1\xe2\xe3")


class TokenIds(NamedTuple):
    """Concatenated token ids for a batch of texts, with each text's start offset and a final end offset."""

    ids: np.ndarray
    bounds: np.ndarray

    def ending_in(self, end_id: int) -> TokenIds:
        """Return a copy with `end_id` appended to each text's token ids."""
        return TokenIds(
            np.insert(self.ids, self.bounds[1:], end_id),
            self.bounds + np.arange(len(self.bounds)),
        )

    def as_binary(self) -> pa.Array:
        """Serialise each text's token ids as little-endian unsigned 32-bit integers."""
        buffers = [
            (4 * self.bounds).astype(np.int32),
            np.ascontiguousarray(self.ids, "<u4"),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(self.bounds) - 1, [None, *map(pa.py_buffer, buffers)]
        )


class SharedTokenizer:
    """A tokenizer whose definition is read once on the driver and broadcast for use in any task."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        configure_workers()
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of each text, without truncating or adding special tokens."""
        return _get_cached_encoder(self._definition.value).encode(texts)


class WordEncoder:
    """Encodes each distinct word once, caching about `_MEMORY_BYTES` of words and their token ids.

    Texts are split only where byte-level pre-tokenizers already split them: before a word's leading space,
    before closing punctuation and after a single line break. If splitting changes the token ids of
    `_PROBE_TEXT`, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._forget()
        self.cuts_words = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self.cuts_words = (
            self.encode(pa.array([_PROBE_TEXT])).ids.tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of each text. Texts must not be null."""
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = (
            _word_starts(data) if self.cuts_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        cache_indices = self._entries(words.dictionary.cast(pa.string()))
        starts = self._bounds[cache_indices]
        word_indices = words.indices.to_numpy()
        sizes = self._bounds[cache_indices + 1] - starts
        batches = np.array_split(
            word_indices, len(word_indices) // _WORD_BATCH_SIZE + 1
        )
        ids = np.concatenate(
            [
                self._ids[expand_ranges(starts[batch], sizes[batch])]
                for batch in batches
            ],
            dtype=np.uint32,
        )
        pa.default_memory_pool().release_unused()
        return TokenIds(
            ids,
            sizes_to_offsets(sizes[word_indices])[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. `words` must be distinct."""
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids, sizes = [self._ids], [self._bounds[-1:]]
        for start, stop in slices(byte_lengths(uncached_words), _CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                uncached_words[start:stop].to_pylist(), add_special_tokens=False
            )
            ids_per_word = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(ids_per_word), self._id_type))
            sizes.append(np.fromiter(map(len, ids_per_word), np.int64))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = np.concatenate(ids)
        self._bounds = np.concatenate(
            [self._bounds[:-1], np.cumsum(np.concatenate(sizes), dtype=np.int32)]
        )
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._bounds = np.empty(0, self._id_type), np.zeros(1, np.int32)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_word_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[spaces] = _BEGINS_WORD[data[spaces + 1]]
    closing_punctuation = np.flatnonzero(_CLOSING.take(data[1:])) + 1
    is_word_start[closing_punctuation] = _ALPHANUMERIC[data[closing_punctuation - 1]]
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    is_word_start[newlines + 1] |= (
        _PRINTABLE[data[newlines - 1]] & _BEGINS_WORD[data[newlines + 1]]
    )
    return is_word_start


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> WordEncoder:
    """Return one encoder per Python worker, so that the worker's tasks share the word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)
