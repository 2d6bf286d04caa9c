"""Match text spans against the documents that share a hot key, without an all-pairs comparison.

Each task builds an inverted index over a slice of the key's source documents. A span is aligned only
with sources that share enough of its words to cut at least one more word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import from_list_array, segment_ids, ranges, is_run_start
from orderloom.llm.chaining import Passage, align_texts

PASSAGES_SCHEMA = "doc_id bigint, start int, end int, source_id bigint, source_start int, source_end int, n_edits int"

# A word is rare if it occurs in at most this many sources. The lowest threshold that rules out other sources is used.
_RARE_WORD_THRESHOLDS = np.array([0, 1, 4, 16, 64, 256])

# Batch size in matrix cells (sources x words of a span).
_MAX_CELLS = 1 << 19


class _ExcerptIndex:
    """Inverted index over a key's source excerpts, numbered from 0, with one posting list per word."""

    def __init__(self, word_lists: pa.ChunkedArray):
        self._words, self._bounds = from_list_array(word_lists)
        entries = np.sort(
            self._words.astype(np.int64) << 32 | segment_ids(self._bounds)
        )
        self._entries = entries[is_run_start(entries)]

    def words(self, source_idx: int) -> list[int]:
        return self._words[
            self._bounds[source_idx] : self._bounds[source_idx + 1]
        ].tolist()

    def lists(
        self, words: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and length of each word's posting list, restricted to sources in ``[start, stop)``."""
        offsets, ends = np.searchsorted(
            self._entries, words.astype(np.int64) << 32 | [[start], [stop]]
        )
        return offsets, ends - offsets

    def listed(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._entries[ranges(offsets, lengths)] & 0xFFFFFFFF

    def have(self, source_indices: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return a boolean (source x word) membership matrix. ``source_indices`` must be sorted."""
        distinct, inverse = np.unique(words, return_inverse=True)
        offsets, lengths = self.lists(
            distinct, source_indices[0], source_indices[-1] + 1
        )
        rows = np.full(source_indices[-1] + 1, len(source_indices))
        rows[source_indices] = np.arange(len(source_indices))
        in_source = np.zeros((len(source_indices) + 1, len(distinct)), bool)
        in_source[
            rows[self.listed(offsets, lengths)],
            np.repeat(np.arange(len(distinct)), lengths),
        ] = True
        return in_source[:-1, inverse]


@dataclass(frozen=True)
class HotKeySearch:
    """Passage search for hot keys, using the settings of ``SubstringDedup``.

    A span is resolved once it has been cut along with ``slack`` words on either side.
    """

    seed_words: int
    min_words: int
    edit_share: float
    slack: int

    def passages(self, spans: pa.Table, sources: pa.Table) -> Iterator[tuple]:
        """Yield a ``PASSAGES_SCHEMA`` row for each passage that cuts more words from a span's excerpt.

        Earlier sources are searched in order until the span is resolved. Both tables have a ``doc_id``
        and the ``words`` of an excerpt starting at ``offset``. Spans also have a ``start``, an ``end``
        and their existing ``cuts`` as ``[low, high)`` ranges.
        """
        if not len(spans) or not len(sources):
            return
        sources = sources.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
        index = _ExcerptIndex(sources["words"])
        ids = sources["doc_id"].to_numpy()
        offsets = sources["offset"].to_numpy()
        words, bounds = from_list_array(spans["words"])
        for row, span in enumerate(
            spans.select(["doc_id", "offset", "start", "end", "cuts"]).to_pylist()
        ):
            doc_id, offset, start, end, cuts = span.values()
            excerpt = words[bounds[row] : bounds[row + 1]]
            is_uncut = np.ones(len(excerpt), bool)
            for cut in cuts or []:
                is_uncut[max(cut["low"] - offset, 0) : max(cut["high"] - offset, 0)] = (
                    False
                )
            padded_span = slice(
                max(start - self.slack - offset, 0), end + self.slack - offset
            )
            for source_idx, passage in self._sweep(
                excerpt, is_uncut, padded_span, index, np.searchsorted(ids, doc_id)
            ):
                source = (
                    ids[source_idx],
                    offsets[source_idx] + passage.source_start,
                    offsets[source_idx] + passage.source_end,
                )
                yield doc_id, offset + passage.start, offset + passage.end, *source, passage.n_edits

    def _sweep(
        self,
        excerpt: np.ndarray,
        is_uncut: np.ndarray,
        span: slice,
        index: _ExcerptIndex,
        n_earlier: int,
    ) -> Iterator[tuple[int, Passage]]:
        candidates = self._candidates(excerpt, is_uncut, index, n_earlier)
        text = excerpt.tolist()
        batch_size = _MAX_CELLS // len(excerpt) + 1
        for batch_start in range(0, len(candidates), batch_size):
            source_indices = candidates[batch_start : batch_start + batch_size]
            in_source = index.have(source_indices, excerpt)
            rows = np.flatnonzero(self._may_cut_more(in_source, is_uncut))
            while len(rows):
                source_idx = source_indices[rows[0]]
                rows = rows[1:]
                aligned = align_texts(
                    text,
                    index.words(source_idx),
                    self.seed_words,
                    self.min_words,
                    self.edit_share,
                )
                new_passages = [
                    passage
                    for passage in aligned
                    if is_uncut[passage.start : passage.end].any()
                ]
                for passage in new_passages:
                    is_uncut[passage.start : passage.end] = False
                    yield source_idx, passage
                if new_passages and not is_uncut[span].any():
                    return
                if new_passages:
                    rows = rows[self._may_cut_more(in_source[rows], is_uncut)]

    def _candidates(
        self,
        excerpt: np.ndarray,
        is_uncut: np.ndarray,
        index: _ExcerptIndex,
        n_earlier: int,
    ) -> np.ndarray:
        """Return the earlier sources that contain a rare word, or all of them if common words alone could cut more."""
        offsets, lengths = index.lists(excerpt, 0, n_earlier)
        thresholds = _RARE_WORD_THRESHOLDS[
            ~self._may_cut_more(lengths > _RARE_WORD_THRESHOLDS[:, None], is_uncut)
        ]
        if not len(thresholds):
            return np.arange(n_earlier)
        is_rare = lengths <= thresholds[0]
        return np.flatnonzero(
            np.bincount(index.listed(offsets[is_rare], lengths[is_rare]))
        )

    def _may_cut_more(self, in_source: np.ndarray, is_uncut: np.ndarray) -> np.ndarray:
        """Return a mask that is False for rows of ``in_source`` that cannot produce a passage with an uncut word.

        A passage starts and ends with a word found in the source, and each missing word costs one edit.
        """
        positions = np.arange(len(is_uncut))
        latest_start = np.minimum(
            positions + 1 - self.min_words,
            np.maximum.accumulate(np.where(is_uncut, positions, -1)),
        )
        first_end = np.searchsorted(latest_start, 0)
        budget = self.edit_share * (positions + 1) - np.cumsum(
            ~in_source, axis=1, dtype=np.int32
        )
        prefix_min = np.minimum.accumulate(np.where(in_source, budget, np.inf), axis=1)[
            :, latest_start[first_end:]
        ]
        return (
            in_source[:, first_end:]
            & (budget[:, first_end:] - prefix_min > -self.edit_share - 1e-3)
        ).any(axis=1)
