"""Byte-level BPE encoding and decoding in linear time.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes alone yields the same two tokens. Merges therefore don't need
to be replayed. An Aho-Corasick pass finds the longest token at each byte offset, and the encoder
greedily takes the longest token compatible with the previous one, backtracking if there is none.
Failed positions are never retried, which keeps the runtime linear even for one very long word.

Bytes are represented as Latin-1 strings, one character per byte, because the automaton matches characters.
"""

import base64
import hashlib
import os
import struct
import sys
from collections.abc import Callable, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from orderloom.llm.arrays import lengths_to_bounds, from_list_array, to_list_array
from orderloom.llm.batches import with_text_columns

# Pre-tokenization pattern of the public 50k vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum entries in each per-task cache: one for encoded pieces and one for token pairs.
_MEMO_ENTRIES = 400_000
# Longer pieces rarely repeat, so they aren't cached.
_MEMO_KEY_LENGTH = 128
# In languages written without spaces an entry takes kilobytes, so each cache also has a memory limit.
_MEMO_BYTES = 64 << 20
# Approximate dict overhead per entry, excluding the key and value.
_SLOT_BYTES = 40

# Spark doesn't validate UTF-8. Invalid bytes are split like symbols and round-trip unchanged.
_UTF8_ERROR_HANDLER = "surrogateescape"


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def encode_texts(
    docs_df: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` for each full ``text``, without special tokens. Null and empty texts yield an empty array.

    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    Merges of equal rank apply leftmost first. Other columns pass through, including nulls, unless an
    output column of the same name replaces them. The same applies to ``decode_ids`` and ``round_trip``.
    """
    get_codec = _make_codec_loader(docs_df, ranks, pattern)
    return with_text_columns(
        docs_df,
        lambda texts: {"token_ids": get_codec().encode(texts)},
        "token_ids array<int>",
    )


def decode_ids(rows: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into binary column ``decoded``; null if the array is null or has a null or unknown id."""
    get_codec = _make_codec_loader(rows, ranks, SPLIT_PATTERN)
    return with_text_columns(
        rows,
        lambda ids: {"decoded": get_codec().decode(ids)},
        "decoded binary",
        ["token_ids"],
    )


def round_trip(
    docs_df: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one pass, adding ``ids_sha256`` for verifying stored ids.

    The checksum is computed over the ids as little-endian unsigned 32-bit integers.
    """
    get_codec = _make_codec_loader(docs_df, ranks, pattern)

    def encode_and_decode(texts: pa.Array) -> dict:
        token_ids = get_codec().encode(texts)
        ids, bounds = from_list_array(token_ids)
        checksums = [
            hashlib.sha256(doc_tokens).hexdigest()
            for doc_tokens in np.split(ids.astype("<u4"), bounds[1:-1])
        ]
        return {
            "token_ids": token_ids,
            "ids_sha256": checksums,
            "decoded": get_codec().decode(token_ids),
        }

    return with_text_columns(
        docs_df,
        encode_and_decode,
        "token_ids array<int>, ids_sha256 string, decoded binary",
    )


class Codec:
    """BPE encoder and decoder built from the output of ``vocabulary_tables``. A token's id is its rank."""

    def __init__(
        self,
        tokens: list[str],
        merges: dict[int, tuple[int, int]],
        prefixes: dict[int, int],
        pattern: str,
    ):
        self._halves = merges
        self._shorter = prefixes
        self._split = regex.compile(pattern).findall
        self._merged = {pair: token for token, pair in merges.items()}
        self._lengths = [len(token) for token in tokens]
        self._bytes = pa.array(
            [token.encode("latin-1") for token in tokens], pa.binary()
        )
        self._automaton = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self._automaton.add_word(token, (len(token) - 1, rank))
        self._automaton.make_automaton()
        self._is_compatible = _BoundedCache(self._stay_apart)
        self._packed_ids = _BoundedCache(self._encode_piece)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        decoded = (
            data.decode(errors=_UTF8_ERROR_HANDLER)
            for data in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        packed = [
            b"".join(map(self._packed_ids.__getitem__, self._split(text)))
            for text in decoded
        ]
        return to_list_array(
            np.frombuffer(b"".join(packed), "<i4"),
            lengths_to_bounds([len(ids) // 4 for ids in packed]),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = token_ids.flatten()
        bounds = lengths_to_bounds(token_ids.value_lengths().fill_null(0).to_numpy())
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._bytes))), ids, None
        )
        return pc.if_else(
            token_ids.is_valid(),
            pc.binary_join(to_list_array(self._bytes.take(valid_ids), bounds), b""),
            None,
        )

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode(errors=_UTF8_ERROR_HANDLER).decode("latin-1")
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = {
            end - offset: token for end, (offset, token) in self._automaton.iter(data)
        }
        lengths = self._lengths
        prefixes = self._shorter
        is_compatible = self._is_compatible
        ids, failed_positions, position, token = [], set(), 0, longest_match.get(0)
        while token is not None:
            end = position + lengths[token]
            if end not in failed_positions and (
                not ids or is_compatible[ids[-1], token]
            ):
                ids.append(token)
                position, token = end, longest_match.get(end)
            elif token in prefixes:
                token = prefixes[token]
            else:
                failed_positions.add(position)
                token = ids.pop()
                position -= lengths[token]
        return struct.pack(f"<{len(ids)}i", *ids)

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check whether two adjacent tokens are compatible.

        Undo the merges next to their boundary in reverse order. No merge across it may take priority over any of them.
        """
        (left, right), rank_limit = pair, len(self._lengths)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # An equal-rank merge across the boundary is further left, so it would take priority.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def vocabulary_tables(
    ranks: Mapping[bytes, int],
) -> tuple[list[str], dict[int, tuple[int, int]], dict[int, int]]:
    """Return the tokens in rank order, plus the merge pair and longest prefix token of each multi-byte token."""
    token_ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
    if sorted(token_ranks.values()) != list(range(len(token_ranks))) or any(
        chr(byte) not in token_ranks for byte in range(256)
    ):
        raise ValueError(
            "a vocabulary needs a token for every byte and ranks without gaps from 0"
        )
    tokens = sorted(token_ranks, key=token_ranks.get)
    merges = {}
    prefixes = {}
    for rank, token in enumerate(tokens):
        if len(token) > 1:
            merges[rank] = _last_merge(token, token_ranks)
            prefixes[rank] = next(
                token_ranks[token[:n]]
                for n in range(len(token) - 1, 0, -1)
                if token[:n] in token_ranks
            )
    return tokens, merges, prefixes


def _last_merge(token: str, token_ranks: Mapping[str, int]) -> tuple[int, int]:
    parts = list(token)
    target_rank = token_ranks[token]
    while len(parts) > 2:
        rank, i = min(
            (token_ranks.get(parts[i] + parts[i + 1], target_rank), i)
            for i in range(len(parts) - 1)
        )
        if rank >= target_rank:
            raise ValueError(
                f"token {target_rank} is not made by merging tokens of lower rank"
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return token_ranks[parts[0]], token_ranks[parts[1]]


class _BoundedCache(dict):
    """Memoization cache that is cleared when full. Unlike an LRU cache, hits need no Python call for bookkeeping."""

    __slots__ = ("_compute", "_n_bytes")

    def __init__(self, compute: Callable):
        self._compute, self._n_bytes = compute, 0

    def __missing__(self, key):
        if len(self) >= _MEMO_ENTRIES or self._n_bytes >= _MEMO_BYTES:
            self.clear()
            self._n_bytes = 0
        value = self._compute(key)
        if len(key) <= _MEMO_KEY_LENGTH:
            self[key] = value
            self._n_bytes += sys.getsizeof(key) + sys.getsizeof(value) + _SLOT_BYTES
        return value


def _make_codec_loader(
    rows: DataFrame, ranks: Mapping[bytes, int], pattern: str
) -> Callable[[], Codec]:
    """Return a function that lazily builds a per-task codec from broadcast tables bounded by the vocabulary size."""
    broadcast_tables, codec = (
        rows.sparkSession.sparkContext.broadcast(vocabulary_tables(ranks)),
        None,
    )

    def get_codec() -> Codec:
        nonlocal codec
        codec = codec or Codec(*broadcast_tables.value, pattern)
        return codec

    return get_codec
