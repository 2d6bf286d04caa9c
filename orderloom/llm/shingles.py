"""Word shingle sets and the task-local part of a set similarity join.

Shingles are stored as 64-bit hashes, so the probability of a hash collision between two texts of
a million words each is below one in ten million.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    lengths_to_bounds,
    distinct_sorted,
    from_list_array,
    segment_ids,
    ranges,
    segment_sums,
)
from orderloom.llm.words import gram_hashes, split_words

LINKS_SCHEMA = "doc_id bigint, other_id bigint, jaccard double"


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as a fraction so that comparisons use integer arithmetic."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> Self:
        if not 0 < similarity <= 1:
            raise ValueError("a Jaccard threshold lies above 0 and up to 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap, size, other_size):
        """Return whether sets with these sizes and ``overlap`` meet the threshold. Accepts arrays or columns."""
        return (
            overlap * self.denominator >= (size + other_size - overlap) * self.numerator
        )

    def is_within_reach(self, overlap, size):
        """Return whether ``overlap`` meets the threshold in the best case, where the other set is a subset."""
        return self.is_met(overlap, size, overlap)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles and their offsets.

    A non-empty text with fewer than ``shingle_size`` words yields a single shingle.
    """
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    n_shingles = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = gram_hashes(words.hashes, words.bounds, shingle_size)[
        ranges(words.bounds[:-1], n_shingles)
    ]
    return distinct_sorted(shingles, lengths_to_bounds(n_shingles))


def find_tile_links(
    tile: pa.Table, threshold: JaccardThreshold, emit_all_links: bool
) -> list[dict]:
    """Generate candidate pairs from a tile's inverted index and verify them on the full shingle sets.

    Each row has ``shingles``, ``signatures`` and ``rooms``, which gives for each signature an upper bound
    on the overlap with a set whose first match is that signature. Rows with the same ``side`` or
    ``component`` are not compared. Unless ``emit_all_links`` is set, each link merges two components,
    so a cluster of near-duplicates yields no more links than it has rows.
    """
    ids, sides, components = (
        tile[name].to_numpy().copy() for name in ("doc_id", "side", "component")
    )
    shingles, set_bounds = from_list_array(tile["shingles"])
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(set_bounds)
    index = _InvertedIndex(tile)
    last_seen_row = np.zeros(len(codes), np.int32)
    links = []

    for row in range(1, len(ids)):
        candidates, max_overlap = index.earlier_in_lists_of(row)
        is_eligible = (components[candidates] != components[row]) & (
            sides[candidates] != sides[row]
        )
        candidates = np.unique(
            candidates[
                is_eligible
                & threshold.is_met(max_overlap, sizes[row], sizes[candidates])
            ]
        )
        if not len(candidates):
            continue
        last_seen_row[codes[set_bounds[row] : set_bounds[row + 1]]] = row
        is_shared = (
            last_seen_row[codes[ranges(set_bounds[candidates], sizes[candidates])]]
            == row
        )
        overlap = segment_sums(is_shared, lengths_to_bounds(sizes[candidates]))
        matches = np.flatnonzero(
            threshold.is_met(overlap, sizes[row], sizes[candidates])
        )
        if not emit_all_links:
            merged, first_indices = np.unique(
                components[candidates[matches]], return_index=True
            )
            components[np.isin(components, merged)], matches = (
                components[row],
                matches[first_indices],
            )
        jaccard = overlap / (sizes[row] + sizes[candidates] - overlap)
        links += [
            {"doc_id": ids[row], "other_id": ids[candidates[i]], "jaccard": jaccard[i]}
            for i in matches
        ]
    return links


class _InvertedIndex:
    """Maps each signature in a tile to a posting list of the rows that contain it, in row order."""

    def __init__(self, tile: pa.Table):
        signatures, self._bounds = from_list_array(tile["signatures"])
        self._rooms, self._members = from_list_array(tile["rooms"])[0], segment_ids(
            self._bounds
        )
        self._listed = np.argsort(signatures, kind="stable")
        self._list_start = np.searchsorted(signatures[self._listed], signatures)
        self._n_before = np.argsort(self._listed) - self._list_start

    def earlier_in_lists_of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows before ``row`` in each of its posting lists, with each pair's smaller overlap bound."""
        row_slice = slice(self._bounds[row], self._bounds[row + 1])
        earlier_postings = self._listed[
            ranges(self._list_start[row_slice], self._n_before[row_slice])
        ]
        max_overlaps = np.repeat(self._rooms[row_slice], self._n_before[row_slice])
        return self._members[earlier_postings], np.minimum(
            self._rooms[earlier_postings], max_overlaps
        )
