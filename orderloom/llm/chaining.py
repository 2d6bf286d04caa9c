"""Seed-and-extend alignment of a text against a single source. All positions are word offsets."""

import heapq
import itertools
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    ranges,
    is_run_start,
    segment_sums,
)

# Penalty for each word a chain skips in either text. Each matching word scores 1.
GAP_COST = 0.125

# Maximum edits allowed when bridging a gap. An extension stops after half as many without improvement.
_MAX_GAP_EDITS = 10

# Up to this many shared runs, lengths are measured word by word and the edit budget pre-check is skipped.
_SMALL_RUN_COUNT = 64

# Above this combined length, slice with memoryviews: copying for every match would cost more than aligning it.
_LARGE_WORD_COUNT = 2000

# A run of words shared by both texts: (text start, source start, length).
Run = tuple[int, int, int]

# A ragged array of texts: (concatenated words, segment bounds).
Ragged = tuple[np.ndarray, np.ndarray]


class Passage(NamedTuple):
    """An alignment of ``text[start:end]`` to ``source[source_start:source_end]`` with ``n_edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int = 0

    def fits(self, min_words: int, edit_share: float) -> bool:
        """Return whether the passage meets the minimum length and stays within the edit budget."""
        return self.end - self.start >= min_words and self.n_edits <= edit_share * (
            self.end - self.start
        )


_EMPTY_PASSAGE = Passage(0, 0, 0, 0)


def may_align(
    texts: Ragged, sources: Ragged, min_words: int, edit_share: float
) -> np.ndarray:
    """Return a mask that is False for texts that cannot contain a passage.

    A word missing from the source costs one edit and cannot start or end a passage.
    """
    (words, bounds), (source_words, source_bounds) = texts, sources
    text_ids = segment_ids(bounds)
    in_source = np.zeros(64 * len(source_words) + 1, bool)
    in_source[
        (source_words + segment_ids(source_bounds) * 0x9E3779B1) % len(in_source)
    ] = True
    in_source = in_source[(words + text_ids * 0x9E3779B1) % len(in_source)]
    budget = edit_share * np.arange(len(words) + 1) - lengths_to_bounds(~in_source)
    n_starts = np.maximum(np.diff(bounds) - min_words + 1, 0)
    starts = ranges(bounds[:-1], n_starts)
    shift = text_ids[starts] * 2 * (len(words) + 1)
    prefix_min = (
        np.minimum.accumulate(
            np.where(in_source[starts], budget[starts], len(words) + 1) - shift
        )
        + shift
    )
    ends = starts + min_words
    return (
        segment_sums(
            in_source[ends - 1] & (budget[ends] - prefix_min > -1e-3),
            lengths_to_bounds(n_starts),
        )
        > 0
    )


def align_texts(
    text: list, source: list, seed_words: int, min_words: int, edit_share: float
) -> list[Passage]:
    """Find aligned passages in two lists of word hashes by chaining all shared seeds, at any position.

    Repetitive texts produce a chain for every offset, so chains with the most uncovered words are
    processed first and fully covered chains are skipped.
    """
    min_shared = min_words - int(edit_share * min_words)
    if (
        len(set(text).intersection(source)) < min_shared
        and (Counter(text) & Counter(source)).total() < min_shared
    ):
        return []
    runs = _find_shared_runs(text, source, seed_words)
    if len(runs) > _SMALL_RUN_COUNT and not _may_fit_edit_budget(
        _find_match_ends(text, source, runs, seed_words), min_words, edit_share
    ):
        return []
    chains = build_collinear_chains(runs)
    spans = [(chain[0][0], chain[-1][0] + chain[-1][2]) for chain in chains]
    heap = sorted(
        (start - end, chain_idx) for chain_idx, (start, end) in enumerate(spans)
    )
    passages, is_covered = [], bytearray(len(text))
    if len(text) + len(source) > _LARGE_WORD_COUNT:
        text = memoryview(np.array(text))
        source = memoryview(np.array(source))
    while heap:
        priority, chain_idx = heapq.heappop(heap)
        n_uncovered = is_covered.count(0, *spans[chain_idx])
        if n_uncovered == -priority:
            for passage in align_chain(
                text, source, chains[chain_idx], min_words, edit_share
            ):
                if is_covered.count(0, passage.start, passage.end):
                    is_covered[passage.start : passage.end] = b"\1" * (
                        passage.end - passage.start
                    )
                    passages.append(passage)
        elif n_uncovered:
            heapq.heappush(heap, (-n_uncovered, chain_idx))
    return passages


def merge_anchors(
    starts: np.ndarray, source_starts: np.ndarray, lengths: np.ndarray
) -> list[Run]:
    """Merge overlapping or adjacent anchors on the same diagonal."""
    diagonals = source_starts.astype(np.int64) - starts
    order = np.lexsort((starts, diagonals))
    starts = starts[order]
    diagonals = diagonals[order]
    # Shift each diagonal into its own range so that a single running maximum handles all of them.
    shift = np.cumsum(is_run_start(diagonals)) << 32
    max_ends = np.maximum.accumulate(shift + starts + lengths[order])
    first = np.flatnonzero(np.append(True, (shift + starts)[1:] > max_ends[:-1]))
    run_lengths = max_ends[np.append(first[1:] - 1, -1)] - (shift + starts)[first]
    return list(
        zip(
            starts[first].tolist(),
            (starts + diagonals)[first].tolist(),
            run_lengths.tolist(),
        )
    )


def build_collinear_chains(runs: Sequence[Run]) -> list[list[Run]]:
    """Partition the runs into chains that advance in both texts, highest score first.

    The gap cost separates into one term for the end of the earlier run and one for the start of the
    later run. The best predecessor is therefore a prefix maximum over source end positions. A Fenwick
    tree answers that query in logarithmic time, while a sweep inserts runs as they end in the text.
    """
    runs = sorted(runs)
    source_ends = sorted(source_start + length for _, source_start, length in runs)
    pending = sorted(
        ((start + length, run_idx) for run_idx, (start, _, length) in enumerate(runs)),
        reverse=True,
    )
    tree = _MaxFenwick(len(runs))
    scores = []
    predecessors = []
    for start, source_start, length in runs:
        while pending[-1][0] <= start:
            end, run_idx = pending.pop()
            source_end = runs[run_idx][1] + runs[run_idx][2]
            tree.offer(
                bisect_left(source_ends, source_end),
                (scores[run_idx] + GAP_COST * (end + source_end), run_idx),
            )
        best_score, best_idx = tree.best_of_first(
            bisect_right(source_ends, source_start)
        )
        gain = best_score - GAP_COST * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(best_idx if gain > 0 else None)

    chains, unused = [], set(range(len(runs)))
    for run_idx in sorted(unused, key=lambda run_idx: -scores[run_idx]):
        chain = []
        while run_idx in unused:
            unused.remove(run_idx)
            chain.append(runs[run_idx])
            run_idx = predecessors[run_idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    text: list, source: list, chain: Sequence[Run], min_words: int, edit_share: float
) -> list[Passage]:
    """Return a chain's passages with at least ``min_words`` words and an edit rate of at most ``edit_share``.

    Runs are expanded to maximal exact matches, and neighbours are merged if a few edits bridge the
    gap. Both ends are extended through edits that are offset by enough matching words, or through any
    edits within budget if the passage would otherwise be too short. If the full alignment exceeds the
    edit budget, its longest parts within budget are returned.
    """
    groups = []
    for match in _find_exact_matches(text, source, chain):
        if groups and (bridged := _bridge_gap(text, source, groups[-1][-1][1], match)):
            groups[-1].append((match, bridged))
        else:
            groups.append([(match, match)])

    passages, max_edits = [], int(edit_share * min_words)
    for group in groups:
        ends = [
            (
                last,
                _Flank(
                    text, source, last.end, last.source_end, 1, max_edits, edit_share
                ),
            )
            for _, last in group
        ]
        for match_idx, (first, prefix) in enumerate(group):
            covered_end = max(
                [passage.end for passage in passages if passage.start <= first.start],
                default=0,
            )
            if ends[-1][0].end <= covered_end:
                continue
            before = _Flank(
                text,
                source,
                first.start - 1,
                first.source_start - 1,
                -1,
                max_edits,
                edit_share,
            )
            for last, after in reversed(ends[match_idx:]):
                if last.end <= covered_end:
                    break
                n_edits = last.n_edits - prefix.n_edits
                n_words = last.end - first.start
                if n_edits > edit_share * (
                    n_words + max(before.extension.end + after.extension.end, min_words)
                ):
                    continue
                core = Passage(
                    first.start, last.end, first.source_start, last.source_end, n_edits
                )
                passage = _attach_flanks(before.extension, core, after.extension)
                if not passage.fits(min_words, edit_share):
                    passage = _extend_core(before, core, after, min_words, edit_share)
                if passage:
                    passages += (
                        []
                        if is_within(passage.start, passage.end, passages)
                        else [passage]
                    )
                    break
    return passages


def is_within(start: int, end: int, passages: Sequence[Passage]) -> bool:
    """Return whether any single passage contains the text range ``[start, end)``."""
    return bool(passages) and any(
        passage.start <= start and end <= passage.end for passage in passages
    )


def edit_distance(left: list, right: list, most: int) -> int | None:
    """Return the Levenshtein distance between two lists, or None if it exceeds ``most``."""
    max_length = max(len(left), len(right))
    right_words = set(right)
    n_shared = sum(map(right_words.__contains__, left))
    if max_length - min(n_shared, len(right)) > most:
        return None
    if not n_shared:
        return max_length
    for n_edits, wavefront in enumerate(
        itertools.islice(_wavefronts(left, right), most + 1)
    ):
        if wavefront.get(len(right) - len(left)) == len(left):
            return n_edits
    return None


class _MaxFenwick:
    """Fenwick tree for prefix maximum queries. Stored values can only increase."""

    def __init__(self, size: int):
        self._nodes = [(-np.inf, -1)] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        node = index + 1
        while node < len(self._nodes) and self._nodes[node] < value:
            self._nodes[node] = value
            node += node & -node

    def best_of_first(self, prefix_length: int) -> tuple[float, int]:
        best = self._nodes[0]
        while prefix_length:
            best = max(best, self._nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return best


class _Flank:
    """Alignments extending outward from one end of an exact match, cached for all passages that end there.

    They start at the given positions and run forward if ``step`` is 1, or backward if it is -1.
    """

    def __init__(
        self,
        text: list,
        source: list,
        pos: int,
        source_pos: int,
        step: int,
        most: int,
        edit_share: float,
    ):
        self._sides = ((text, pos), (source, source_pos))
        self._step = step
        self._most = most
        self._share = edit_share
        window, source_window = self._words(max(most, _MAX_GAP_EDITS // 2) + 1)
        if set(window).isdisjoint(source_window):
            self.extension = _EMPTY_PASSAGE
            self.options = [_EMPTY_PASSAGE]
            self.most_spare = 0

    @cached_property
    def extension(self) -> Passage:
        return _best_extension(*self._words(), self._share)

    @cached_property
    def options(self) -> list[Passage]:
        return _align_flanks(*self._words(), self._most)

    @cached_property
    def most_spare(self) -> float:
        return max(self._share * option.end - option.n_edits for option in self.options)

    def _words(self, n_words: int = 2**31) -> list[list]:
        if self._step > 0:
            return [words[pos : pos + n_words] for words, pos in self._sides]
        return [
            words[max(pos + 1 - n_words, 0) : pos + 1][::-1]
            for words, pos in self._sides
        ]


def _find_shared_runs(text: list, source: list, seed_words: int) -> list[Run]:
    """Return all maximal shared runs that contain a seed.

    Seeds preceded by matching words do not start a run, which limits the number of pairs in repetitive texts.
    """

    def iter_seeds(words: list) -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(seed_words)))

    seeds = list(iter_seeds(text))
    source_seeds = list(iter_seeds(source))
    starts = _find_run_starts(seeds, source_seeds)
    if len(starts) <= _SMALL_RUN_COUNT:
        return [
            (start, pos, _advance_diagonal(text, source, start, pos - start) - start)
            for start, pos in starts
        ]
    # First and last seeds alternate along a diagonal, so they can be paired without scanning each run.
    firsts = np.array(starts).T
    lasts = (
        np.array([len(seeds), len(source_seeds)])
        - 1
        - _find_run_starts(seeds[::-1], source_seeds[::-1])
    ).T
    firsts, lasts = (
        pairs[:, np.lexsort((pairs[0], pairs[1] - pairs[0]))]
        for pairs in (firsts, lasts)
    )
    return merge_anchors(*firsts, lasts[0] - firsts[0] + seed_words)


def _find_run_starts(seeds: list, source_seeds: list) -> list[tuple[int, int]]:
    """Return the (text, source) positions where the seeds match but the preceding seeds do not."""
    pos_by_seed = dict(zip(source_seeds, itertools.count()))
    if len(pos_by_seed) == len(source_seeds):
        matches = [-2, *map(pos_by_seed.get, seeds, itertools.repeat(-2))]
        return [
            (start, pos)
            for start, pos in enumerate(matches[1:])
            if pos >= 0 and matches[start] != pos - 1
        ]
    seed_index, starts = defaultdict(dict), []
    for pos, (prev_source_seed, seed) in enumerate(
        itertools.pairwise([None, *source_seeds])
    ):
        seed_index[seed].setdefault(prev_source_seed, []).append(pos)
    for start, (prev_seed, seed) in enumerate(itertools.pairwise([(), *seeds])):
        if seed in seed_index:
            for prev_source_seed, source_starts in seed_index[seed].items():
                if prev_source_seed != prev_seed:
                    starts += [(start, pos) for pos in source_starts]
    return starts


def _find_match_ends(
    text: list, source: list, runs: Sequence[Run], seed_words: int
) -> np.ndarray:
    """Return, for each text position including ``len(text)``, where its longest match with the source ends."""
    ends = np.arange(len(text) + 1)
    for n_words in range(1, seed_words):
        ngrams, source_ngrams = (
            zip(*(words[offset:] for offset in range(n_words)))
            for words in (text, source)
        )
        ends[:-n_words] += np.fromiter(
            map(set(source_ngrams).__contains__, ngrams), bool
        )
    starts, _, lengths = np.array(runs).T
    np.maximum.at(ends, starts, starts + lengths)
    return np.maximum.accumulate(ends)


def _may_fit_edit_budget(
    match_ends: np.ndarray, min_words: int, edit_share: float
) -> bool:
    """Return False if no passage is possible even when every edit is followed by the longest match.

    Every valid passage has a valid part shorter than twice ``min_words``, which bounds the edit counts to try.
    """
    starts = np.arange(len(match_ends))
    ends = match_ends
    for n_edits in range(int(2 * edit_share * min_words) + 1):
        if Passage(0, (ends - starts).max(), 0, 0, n_edits).fits(min_words, edit_share):
            return True
        ends = match_ends.take(ends + 1, mode="clip")
    return False


def _find_exact_matches(
    text: list, source: list, chain: Sequence[Run]
) -> list[Passage]:
    matches = []
    for start, source_start, length in chain:
        diagonal = source_start - start
        if (
            matches
            and matches[-1].end > start
            and matches[-1].source_end - matches[-1].end == diagonal
        ):
            continue
        end = _advance_diagonal(text, source, start + length, diagonal)
        while (
            min(start, start + diagonal) > 0
            and text[start - 1] == source[start + diagonal - 1]
        ):
            start -= 1
        matches.append(Passage(start, end, start + diagonal, end + diagonal))
    return matches


def _bridge_gap(
    text: list, source: list, passage: Passage, match: Passage
) -> Passage | None:
    """Extend the passage through the next exact match, or return None if that adds nothing or needs too many edits."""
    overlap = max(0, passage.end - match.start, passage.source_end - match.source_start)
    if match.start + overlap >= match.end:
        return None
    gaps = (
        text[passage.end : match.start + overlap],
        source[passage.source_end : match.source_start + overlap],
    )
    if (n_edits := edit_distance(*gaps, _MAX_GAP_EDITS)) is None:
        return None
    return Passage(
        passage.start,
        match.end,
        passage.source_start,
        match.source_end,
        passage.n_edits + n_edits,
    )


def _extend_core(
    before: _Flank, core: Passage, after: _Flank, min_words: int, edit_share: float
) -> Passage | None:
    """Return the valid passage around ``core`` with the fewest edits and a matching word at both ends, if any."""
    n_words = core.end - core.start
    max_edits = int(edit_share * (n_words + min_words)) - core.n_edits
    if (
        max_edits < 0
        or before.options[-1].end + n_words + after.options[-1].end < min_words
    ):
        return None
    if (
        before.most_spare + edit_share * n_words + after.most_spare
        < core.n_edits - 1e-3
    ):
        return None
    left_options, right_options = (
        [option for option in flank.options if option.n_edits <= max_edits]
        for flank in (before, after)
    )
    candidates = (
        _attach_flanks(left, core, right)
        for left in left_options
        for right in right_options
    )
    valid_passages = (
        passage for passage in candidates if passage.fits(min_words, edit_share)
    )
    return min(
        valid_passages,
        key=lambda passage: (passage.n_edits, passage.start - passage.end),
        default=None,
    )


def _align_flanks(text: list, source: list, most: int) -> list[Passage]:
    """Return prefix alignments of increasing length that end on a matching word and use up to ``most`` edits."""
    flanks = [Passage(0, 0, 0, 0)]
    for n_edits, wavefront in zip(range(most + 1), _wavefronts(text, source)):
        for diagonal, end in wavefront.items():
            lower_bound = max(flanks[-1].end, -diagonal)
            while end > lower_bound and text[end - 1] != source[end + diagonal - 1]:
                end -= 1
            if end > lower_bound:
                flanks.append(Passage(0, end, 0, end + diagonal, n_edits))
    return flanks


def _attach_flanks(before: Passage, passage: Passage, after: Passage) -> Passage:
    return Passage(
        passage.start - before.end,
        passage.end + after.end,
        passage.source_start - before.source_end,
        passage.source_end + after.source_end,
        passage.n_edits + before.n_edits + after.n_edits,
    )


def _best_extension(text: list, source: list, edit_share: float) -> Passage:
    """Return the prefix alignment with the largest remaining edit budget."""
    best, best_budget = Passage(0, 0, 0, 0), 0.0
    for n_edits, wavefront in enumerate(_wavefronts(text, source)):
        if n_edits > best.n_edits + _MAX_GAP_EDITS // 2:
            break
        diagonal = max(wavefront, key=wavefront.get)
        if (budget := edit_share * wavefront[diagonal] - n_edits) > best_budget:
            best = Passage(
                0, wavefront[diagonal], 0, wavefront[diagonal] + diagonal, n_edits
            )
            best_budget = budget
    return best


def _wavefronts(left: list, right: list) -> Iterator[dict[int, int]]:
    """Yield the furthest position in ``left`` reachable on each diagonal with 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: _advance_diagonal(left, right, 0, 0)}
    n_left = len(left)
    n_right = len(right)
    for n_edits in itertools.count(1):
        yield wavefront
        previous = [-1, -1, *wavefront.values(), -1, -1][n_edits > n_left :]
        diagonals = range(-min(n_edits, n_left), min(n_edits, n_right) + 1)
        wavefront = {}
        # This loop dominates alignment time, and inline comparisons are much cheaper than function calls.
        for diagonal, lower, same, higher in zip(
            diagonals, previous, previous[1:], previous[2:]
        ):
            pos = (same if same > higher else higher) + 1
            if lower > pos:
                pos = lower
            if pos >= n_left or pos + diagonal >= n_right:
                pos = min(n_left, n_right - diagonal)
            elif left[pos] == right[pos + diagonal]:
                pos = _advance_diagonal(left, right, pos + 1, diagonal)
            wavefront[diagonal] = pos


def _advance_diagonal(left: list, right: list, pos: int, diagonal: int) -> int:
    end = min(len(left), len(right) - diagonal)
    while pos < end and left[pos] == right[pos + diagonal]:
        pos += 1
        while not pos % 64 and pos + 64 <= end:
            if left[pos : pos + 64] != right[pos + diagonal : pos + diagonal + 64]:
                break
            pos += 64
    return pos
