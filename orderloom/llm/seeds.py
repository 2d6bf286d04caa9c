"""Select and match seeds: word k-mer fingerprints used to find documents that share a passage."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    from_list_array,
    segment_ids,
    pack_sequences,
    ranges,
    mix64,
    is_run_start,
    unpack_sequences,
)
from orderloom.llm.words import gram_hashes, count_remaining_words

# There can be one seed per word, so seeds are shuffled as packed lists, with one row per hash partition.
SEEDS_SCHEMA = "part int, seed binary, doc_id binary, position binary"
# A hit packs the seed's position into the high 32 bits and its origin into the low 32 bits.
HITS_SCHEMA = "doc_id bigint, hit bigint"
SPANS_SCHEMA = "doc_id bigint, key bigint, start int, end int"

_ORIGIN_WORDS = 256

# Number of seeds a task buffers before partitioning them.
_SEED_BUFFER_SIZE = 1 << 19

# Parallel arrays of seed hashes, document ids and word positions.
Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]
_OCCURRENCE_COLUMNS = {"seed": np.int64, "doc_id": np.int64, "position": np.int32}


@dataclass(frozen=True)
class SeedSelector:
    """Selects seeds from documents represented as lists of 32-bit word hashes.

    In every ``window`` consecutive k-mers of ``seed_words`` words, the k-mer with the minimum hash (the
    minimizer) is a seed, as in Schleimer et al., "Winnowing" (2003). A window of 1 selects every k-mer.
    """

    seed_words: int
    window: int

    def seeds(
        self, word_lists: pa.Array, doc_ids: pa.Array, partitions: range
    ) -> Occurrences:
        """Return all occurrences of seeds that hash to ``partitions``, out of ``partitions.stop`` in total."""
        word_hashes, bounds = from_list_array(word_lists)
        kmer_hashes, seed_indices = self._picks(word_hashes, bounds)
        seed_indices = seed_indices[
            count_remaining_words(bounds) >= self.seed_words + self.window - 1
        ]
        seed_indices = seed_indices[is_run_start(seed_indices)]
        partition_ids = (kmer_hashes % partitions.stop).astype(
            np.min_scalar_type(max(partitions.stop, partitions.step))
        )
        seed_indices = seed_indices[
            partition_ids[seed_indices] % partitions.step == partitions.start
        ]
        doc_indices = segment_ids(bounds)[seed_indices]
        return (
            kmer_hashes[seed_indices].view(np.int64),
            doc_ids.to_numpy()[doc_indices],
            (seed_indices - bounds[doc_indices]).astype(np.int32),
        )

    def stretches(
        self, hit_lists: pa.Array, doc_ids: pa.Array, least_span: int, most_gap: int
    ) -> dict:
        """Return spans between pairs of shared seeds, keyed by both origins. Each document's hits must be sorted.

        Adjacent seeds with the same origin are merged, as are overlapping spans with the same key.
        """
        hits, bounds = from_list_array(hit_lists)
        # Put the document index in the high bits so that a single search covers all documents.
        positions = (segment_ids(bounds) << 32) + (hits >> 32)
        origins = hits & 0xFFFFFFFF
        is_first = is_run_start(origins) | (np.diff(positions, prepend=0) > self.window)
        starts = positions[is_first]
        ends = positions[np.roll(is_first, -1)] + self.seed_words
        origins = origins[is_first]
        indices = np.arange(len(starts))
        n_candidates = np.searchsorted(starts, ends + most_gap, "right") - indices
        left = np.repeat(indices, n_candidates)
        right = ranges(indices, n_candidates)
        is_long_enough = ends[right] - starts[left] >= least_span
        left = left[is_long_enough]
        right = right[is_long_enough]

        keys = origins[left] << 32 | origins[right]
        order = np.lexsort((keys, starts[left] >> 32))
        keys = keys[order]
        starts = starts[left[order]]
        ends = ends[right[order]]
        doc_indices = starts >> 32
        group_offsets = np.cumsum(is_run_start(doc_indices, keys)) << 32
        running_max_end = np.maximum.accumulate(group_offsets + ends) - group_offsets
        is_first = is_run_start(group_offsets) | (starts > np.roll(running_max_end, 1))
        return {
            "doc_id": doc_ids.to_numpy()[doc_indices[is_first]],
            "key": keys[is_first],
            "start": starts[is_first].astype(np.int32),
            "end": running_max_end[np.roll(is_first, -1)].astype(np.int32),
        }

    def _picks(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the k-mer hash at each word and the index of the leftmost minimizer in the window starting there."""
        kmer_hashes = gram_hashes(mix64(word_hashes), bounds, self.seed_words)
        minimizers = kmer_hashes >> 32 << 32 | np.arange(
            len(kmer_hashes), dtype=np.uint64
        )
        current_width = 1
        while current_width < self.window:
            step = min(current_width, self.window - current_width)
            minimizers[:-step] = np.minimum(minimizers[:-step], minimizers[step:])
            current_width += step
        return kmer_hashes, (minimizers & 0xFFFFFFFF).view(np.int64)


def occurrences(rows: pa.Table | pa.RecordBatch) -> Occurrences:
    """Unpack ``SEEDS_SCHEMA`` rows into flat arrays of seeds, document ids and positions."""
    return tuple(
        from_list_array(unpack_sequences(rows[name], dtype))[0]
        for name, dtype in _OCCURRENCE_COLUMNS.items()
    )


def partition_seeds(
    batches: Iterable[Occurrences], partitions: range, width: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition seeds into ``SEEDS_SCHEMA`` rows, merging every ``width`` consecutive ``partitions`` into one."""
    for columns in _buffer_occurrences(batches):
        partition_ids = (
            columns[0].view(np.uint64) % partitions.stop // (partitions.step * width)
        ).astype(np.min_scalar_type(len(partitions)))
        order = np.argsort(partition_ids, kind="stable")
        bounds = np.append(
            np.flatnonzero(is_run_start(partition_ids[order])), len(order)
        )
        packed = {
            name: pack_sequences(values[order], bounds)
            for name, values in zip(_OCCURRENCE_COLUMNS, columns)
        }
        yield pa.record_batch(
            {"part": partition_ids[order[bounds[:-1]]].astype(np.int32), **packed}
        )


def shared_seeds(part: pa.Table) -> pa.Table:
    """Return a hit for each occurrence of a seed that appears in multiple documents.

    A seed's *origin* is a hash identifying the text block of its first occurrence. Identical seeds have
    the same origin, and seeds from the same shared line usually do too.
    """
    seeds, doc_ids, positions = occurrences(part)
    order = np.argsort(seeds)
    is_first = is_run_start(seeds[order])
    order = order[~(is_first & np.roll(is_first, -1))]
    order = order[np.lexsort((positions[order], doc_ids[order]))]
    doc_ids = doc_ids[order]
    positions = positions[order].astype(np.uint64)
    _, first_indices, seed_ids = np.unique(
        seeds[order], return_index=True, return_inverse=True
    )
    is_shared = (
        np.bincount(seed_ids, doc_ids != doc_ids[first_indices][seed_ids]) > 0
    )[seed_ids]
    origins = (
        mix64(mix64(doc_ids[first_indices]) + positions[first_indices] // _ORIGIN_WORDS)
        >> 32
    )
    hits = (positions << 32 | origins[seed_ids]).view(np.int64)
    return pa.table({"doc_id": doc_ids[is_shared], "hit": hits[is_shared]})


def _buffer_occurrences(batches: Iterable[Occurrences]) -> Iterator[Occurrences]:
    buffer, n_buffered = [], 0
    for columns in batches:
        buffer.append(columns)
        n_buffered += len(columns[0])
        if n_buffered >= _SEED_BUFFER_SIZE:
            columns = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            n_buffered = 0
            yield columns
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))
