"""Vectorized word tokenization and hashing over raw UTF-8 bytes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import lengths_to_bounds, ranges, mix64, segment_sums

# 64-bit golden ratio constant. It must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. ``start`` and ``end`` are byte offsets from the start of the first text."""

    hashes: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", bounds - bounds[
        0
    ]


def split_words(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> Words:
    """Tokenize each text into maximal runs of ``word_bytes`` and hash them to 64 bits, ignoring ASCII case."""
    data, text_bounds = text_bytes(texts)
    in_word = np.frombuffer(b"\0" + data.translate(word_bytes) + b"\0", bool)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[text_bounds] = False
    start = np.flatnonzero(in_word[1:] & ~continues_word)
    end = np.flatnonzero(in_word[:-1] & ~continues_word)
    return Words(
        _hash_spans(data.lower(), start, end),
        np.searchsorted(start, text_bounds),
        start,
        end,
    )


def count_remaining_words(bounds: np.ndarray) -> np.ndarray:
    """Count the words from each word (inclusive) to the end of its text."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def gram_hashes(hashes: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """Compute a rolling hash of the n-gram starting at each word, truncated at the end of its text."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    ends = np.arange(len(hashes)) + np.minimum(count_remaining_words(bounds), n)
    return mix64((prefix_sums[ends] - prefix_sums[:-1]) * inverse_powers)


def _hash_spans(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks, mixing every chunk with its offset from the end of the span."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    n_chunks = (end - start + 7) // 8
    chunk_start = np.repeat(start, n_chunks) + 8 * ranges(0, n_chunks)
    bytes_left = np.repeat(end, n_chunks) - chunk_start
    chunks = uint64_view[chunk_start] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    return segment_sums(
        mix64(chunks + bytes_left.view(np.uint64) * _HASH_BASE),
        lengths_to_bounds(n_chunks),
    )
