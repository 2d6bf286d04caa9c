"""NumPy utilities for ragged arrays inside a Spark task.

Many short sequences are stored as one flat array plus an offsets array, ``bounds``: sequence ``i`` is
``values[bounds[i]:bounds[i + 1]]``, as in an Arrow list array.
"""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to bounds."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence, returning 0 for empty ones. For booleans, count the true values."""
    totals = np.zeros(
        len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    is_non_empty = bounds[1:] > bounds[:-1]
    totals[is_non_empty] = np.add.reduceat(
        values, bounds[:-1][is_non_empty], dtype=totals.dtype
    )
    return totals


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row where any key differs from the previous row."""
    is_first = np.ones(len(keys[0]), bool)
    is_first[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_first


def distinct_sorted(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning the new values and bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_first = is_run_start(values, segment_ids(bounds))
    return values[is_first], lengths_to_bounds(segment_sums(is_first, bounds))


def search_sorted_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``query_keys`` found in ``sorted_keys``, and each match's index in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(query_keys), bool), np.zeros(0, np.int64)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    is_found = sorted_keys[indices] == query_keys
    return is_found, indices[is_found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def set_fingerprints(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compute a 16-byte fingerprint for each set of 64-bit hashes, or null for an empty set."""
    hash_sums = np.column_stack(
        [segment_sums(hashes, bounds), segment_sums(mix64(hashes), bounds)]
    )
    return pa.array(
        [
            pair.tobytes() if size else None
            for pair, size in zip(hash_sums, np.diff(bounds))
        ],
        pa.binary(),
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the ``left``-``right`` edges and return each node's root (its component's minimum)."""
    roots = roots.copy()
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to values and bounds, treating null lists as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and bounds; the inverse of ``from_list_array``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_sequences(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Serialize each sequence to bytes. Spark copies binary values in bulk but processes arrays element by element."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def unpack_sequences(packed: pa.Array | pa.ChunkedArray, dtype: type) -> pa.ListArray:
    """Deserialize the output of ``pack_sequences`` into lists of ``dtype`` values."""
    packed = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    ).cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return to_list_array(values, (offsets - offsets[0]) // values.itemsize)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Build a matrix with one row per list, zero-padded to the longest list or ``width``, whichever is larger."""
    values, bounds = from_list_array(lists)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
