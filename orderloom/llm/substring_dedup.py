"""Remove exact and near-duplicate passages across documents using collinear chaining.

1. Find every occurrence of each k-mer seed that appears in more than one document.
2. Key each span of text between two shared seeds by that ordered pair. Keys within a common line
   are therefore widely shared, but the keys of spans that extend beyond it are not.
3. Align each span with the first document that has its key: chain all seeds shared by the two
   excerpts, with a gap penalty, and report sufficiently long and similar alignments as passages.
4. That document may contain only fragments of the passage, so compare each passage-length span that
   is not yet fully covered with every earlier document that has its key. For hot keys, a word index
   selects the documents that can extend the coverage, until the span is fully covered.

Spans shorter than the minimum passage length are compared only in step 3.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    lengths_to_bounds,
    from_list_array,
    segment_ids,
    pack_sequences,
    ranges,
    mix64,
    set_fingerprints,
    segment_sums,
    unpack_sequences,
)
from orderloom.llm.batches import (
    arrow_schema,
    map_texts,
    pieces,
    release_memory,
    with_text_columns,
)
from orderloom.llm.chaining import align_texts, may_align
from orderloom.llm.crowds import PASSAGES_SCHEMA, HotKeySearch
from orderloom.llm.seeds import (
    HITS_SCHEMA,
    SEEDS_SCHEMA,
    SPANS_SCHEMA,
    SeedSelector,
    partition_seeds,
    occurrences,
    shared_seeds,
)
from orderloom.llm.tables import (
    Store,
    find_exact_duplicates,
    find_hot_keys,
    is_broadcastable,
    join_bucketed,
    join_counted,
    join_with_bitmap_filter,
    join_lookup,
    deduplicate_by_id,
    stages,
    drop_exact_duplicates,
)
from orderloom.llm.words import (
    Words,
    gram_hashes,
    split_words,
    text_bytes,
    count_remaining_words,
)
from orderloom.session import shuffle_partitions
from orderloom.sources.workspace import bucketed, materialize

_SPAN_COLUMNS = ("start", "end", "source_id", "source_start", "source_end", "n_edits")
_SOURCE_COLUMN_RENAMES = {
    "doc_id": "source_id",
    "start": "source_start",
    "end": "source_end",
}
_ALIGNED_SCHEMA = "aligned array<struct<start: int, end: int, source_start: int, source_end: int, n_edits: int>>"

# Approximate number of seeds that a task sorts at once.
_PART_SEEDS = 250_000
# Shuffle the seeds in this many passes, so that they are never all on disk at the same time.
_N_PASSES = 2
# Maximum partitions per shuffle, so that each row packs many seeds regardless of corpus size.
_FAN_OUT = 4096
# Keys with at most this many spans are never worth salting to find their first document.
_MAX_GATHERED = 1000
# Keys with at most this many spans have their spans compared pairwise.
_MAX_PAIRED = 32
# Keys with more are searched in tiles of roughly this many span words and source words.
_TILE_WORDS = 1 << 18
_TILE_SOURCE_WORDS = 1 << 20


@dataclass(frozen=True)
class SubstringDedup:
    """Finds passages of at least ``min_words`` words that also occur in a document with a lower ``doc_id``.

    A passage may differ from its source by edits to at most ``edit_share`` of its words. Words are split
    on ASCII whitespace and compared ignoring ASCII case. Texts are not truncated. Passages repeated only
    within one document are kept. Null, empty and short texts have no passages. Rows are deduplicated
    by id, rows with a null id are excluded from matching, and empty input produces empty output.

    Editing a fifth of the words may leave no more than four consecutive words intact, so every 4-gram
    is a seed. A ``window`` above 1 subsamples the seeds, which is safe only for exact duplicates.
    """

    min_words: int = 50
    edit_share: float = 0.2
    seed_words: int = 4
    window: int = 1

    def __post_init__(self):
        if (
            min(self.seed_words, self.window) < 1
            or self.min_words < self.seed_words + 2 * self.window - 1
        ):
            raise ValueError("the shortest passage must hold two windows of seeds")
        if self._intact_seeds < 2:
            raise ValueError(
                "the edits must leave two windows of seed_words words intact; use shorter seeds"
            )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return one row per passage: doc_id, start, end, source_id, source_start, source_end and n_edits.

        Positions are zero-based word offsets with exclusive ends. Passages from different sources may overlap.
        """
        return self._passages(
            deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages from ``text`` and add the ``passages`` and ``n_removed_words`` columns.

        Repeats of a removed passage within the same document are removed too. Each word is removed with
        its trailing whitespace, and the remaining text is unchanged. Other columns pass through, including
        nulls, except that existing columns with the same name as an added column are replaced.
        """
        docs = deduplicate_by_id(docs.drop("passages", "n_removed_words"), "doc_id")
        min_words = self.min_words
        passages = self._passages(docs)
        doc_passages = passages.groupBy("doc_id").agg(
            F.sort_array(F.collect_set(F.struct(*_SPAN_COLUMNS))).alias("passages")
        )
        if is_broadcastable(passages):
            annotated_docs = docs.join(F.broadcast(doc_passages), "doc_id", "left")
        else:
            annotated_docs = join_with_bitmap_filter(
                docs, doc_passages, "doc_id", "left"
            )

        def remove_passages(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> dict:
            words = split_words(texts)
            is_removed = _mark_internal_repeats(
                words, _covered_word_mask(words, starts, ends), min_words
            )
            return {
                "_rest": _remove_words(texts, words, is_removed),
                "n_removed_words": segment_sums(is_removed, words.bounds),
            }

        # Pass null for texts without passages, so that they never leave the JVM.
        inputs = [
            F.when(F.col("passages").isNotNull(), F.col("text")).alias("text"),
            "passages.start",
            "passages.end",
        ]
        result = with_text_columns(
            annotated_docs,
            remove_passages,
            "_rest string, n_removed_words bigint",
            inputs,
        )
        text = F.when(F.col("n_removed_words") > 0, F.col("_rest")).otherwise(
            F.col("text")
        )
        return result.withColumns(
            {"text": text, "passages": F.coalesce("passages", F.array())}
        ).drop("_rest")

    @property
    def _intact_seeds(self) -> int:
        """Minimum number of k-mers a passage shares with its source, as each edit breaks at most ``seed_words``."""
        if self.seed_words * self.edit_share >= 1:
            return 0
        return (
            self.min_words
            - self.seed_words
            + 1
            - int(self.seed_words * self.edit_share * self.min_words)
        )

    @property
    def _least_span(self) -> int:
        """Minimum number of words from a passage's first seed to its last, reached when the seeds are contiguous."""
        return self._intact_seeds + self.seed_words - 1 - 2 * (self.window - 1)

    def _passages(self, docs: DataFrame) -> DataFrame:
        docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text").where(
            "doc_id IS NOT NULL"
        )
        spark = docs.sparkSession
        min_source_words = self.min_words - int(self.edit_share * self.min_words)
        hashed_docs = _hash_words(docs).where(F.col("n_words") >= min_source_words)
        with stages(spark) as store, bucketed(hashed_docs, "doc_id") as hashed_docs:
            duplicates = find_exact_duplicates(hashed_docs, "doc_id", store)
            words = hashed_docs.select("doc_id", "words")
            n_words = hashed_docs.agg(F.sum("n_words")).first()[0] or 0
            spans = self._shared_stretches(
                drop_exact_duplicates(words, duplicates, "doc_id"), n_words, store
            )
            later_spans = spans.where("doc_id != first_id").drop("firsts")

            first_doc_pairs = spans.selectExpr(
                "doc_id", "start", "end", "first_id AS source_id", "inline(firsts)"
            )
            matches = store(
                self._aligned(
                    first_doc_pairs.where("doc_id != source_id"), words, store
                )
            )

            uncovered_spans = store(self._unsettled(later_spans, matches))
            is_hot_key = F.col("n") > _MAX_PAIRED
            source_spans = (
                later_spans.where(~is_hot_key)
                .withColumnsRenamed(_SOURCE_COLUMN_RENAMES)
                .drop("first_id", "n")
            )
            pairs = (
                uncovered_spans.where(~is_hot_key)
                .join(source_spans, "key")
                .where("source_id < doc_id")
            )
            extra_matches = _filter_uncovered_spans(
                self._aligned(pairs, words, store), matches
            ).drop("cuts")
            if not (hot_spans := uncovered_spans.where(is_hot_key)).isEmpty():
                extra_matches = extra_matches.unionByName(
                    self._searched(
                        hot_spans, later_spans.where(is_hot_key), words, store
                    )
                )
            extra_matches = extra_matches.groupBy("doc_id", "start", "end").agg(
                F.min(F.struct(*_SPAN_COLUMNS)).alias("span")
            )

            full_doc_matches = hashed_docs.where(
                F.col("n_words") >= self.min_words
            ).select("doc_id", "n_words")
            full_doc_matches = join_lookup(
                full_doc_matches, duplicates.where("doc_id != original"), "doc_id"
            )
            full_doc_matches = full_doc_matches.selectExpr(
                "doc_id", "0", "n_words", "original", "0", "n_words", "0"
            )
            return materialize(
                matches.union(extra_matches.select("doc_id", "span.*")).union(
                    full_doc_matches
                ),
                "passages",
            )

    def _shared_stretches(
        self, words: DataFrame, n_words: int, store: Store
    ) -> DataFrame:
        """Return the spans between shared seeds, in the output format of ``_with_first_document``."""
        selector = SeedSelector(self.seed_words, self.window)
        n_partitions = n_words // _PART_SEEDS + 1
        # Each shuffle level writes another copy of the seeds to disk, so scale the passes to match.
        n_passes = min(
            _N_PASSES * len(_shuffle_widths(n_partitions // _N_PASSES + 1)),
            n_partitions,
        )

        def find_seed_hits(pass_index: int) -> DataFrame:
            seeds = _shuffle_seeds(
                words, selector, range(pass_index, n_partitions, n_passes)
            )
            return seeds.groupBy("part").applyInArrow(shared_seeds, HITS_SCHEMA)

        build_spans = partial(
            selector.stretches, least_span=self._least_span, most_gap=2 * self.min_words
        )
        with stages(words.sparkSession) as store_keys:
            with stages(words.sparkSession) as store_hits:
                hits = reduce(
                    DataFrame.union,
                    [store_hits(find_seed_hits(i)) for i in range(n_passes)],
                )
                doc_hits = hits.groupBy("doc_id").agg(
                    F.sort_array(F.collect_list("hit")).alias("hits")
                )
                spans = store_keys(
                    map_texts(doc_hits, build_spans, SPANS_SCHEMA, ["hits", "doc_id"])
                )
            return store(_with_first_document(spans, store_keys))

    def _unsettled(self, spans: DataFrame, passages: DataFrame) -> DataFrame:
        """Return passage-length spans that have uncovered words, or may have some within a window of either end."""
        slack = self.window - 1
        uncovered = _filter_uncovered_spans(
            spans.where(F.expr("end - start") >= self.min_words - 2 * slack),
            passages,
            slack,
        )
        is_near = (
            f"cut.high > start - {self.min_words} AND cut.low < end + {self.min_words}"
        )
        return uncovered.withColumn("cuts", F.expr(f"filter(cuts, cut -> {is_near})"))

    def _searched(
        self,
        uncovered_spans: DataFrame,
        source_spans: DataFrame,
        words: DataFrame,
        store: Store,
    ) -> DataFrame:
        """Find additional passages for spans with hot keys, comparing every span slice with every source slice."""
        search = HotKeySearch(
            self.seed_words, self.min_words, self.edit_share, slack=self.window - 1
        )
        schema = arrow_schema(PASSAGES_SCHEMA)

        def search_tile(tile: pa.Table) -> pa.Table:
            tile = tile.drop_columns("words").append_column(
                "words", unpack_sequences(tile["words"], np.int32)
            )
            is_source = tile["is_source"].to_numpy()
            matches = search.passages(tile.filter(~is_source), tile.filter(is_source))
            return pa.Table.from_pylist(
                [dict(zip(schema.names, passage)) for passage in matches], schema
            )

        spans = uncovered_spans.withColumn("is_source", F.lit(False))
        spans = spans.unionByName(
            source_spans.withColumn("is_source", F.lit(True)), allowMissingColumns=True
        )
        spans = spans.withColumn(
            "offset", F.greatest(F.col("start") - self.min_words, F.lit(0))
        )
        spans = spans.withColumn(
            "n_words", F.col("end") + self.min_words - F.col("offset")
        )
        slice_counts = spans.groupBy("key").agg(
            F.expr(f"ceil(sum(if(is_source, 0, n_words)) / {_TILE_WORDS}) AS n_slices"),
            F.expr(
                f"ceil(sum(if(is_source, n_words, 0)) / {_TILE_SOURCE_WORDS}) AS n_source_slices"
            ),
        )
        spans = store(
            join_lookup(
                spans,
                store(slice_counts.where("n_slices > 0")),
                "key",
                spread_by="doc_id",
            )
        )
        spans = spans.join(words, "doc_id")
        spans = spans.withColumn(
            "words",
            _slice_packed_words(F.col("offset"), F.col("offset") + F.col("n_words")),
        )
        for name, is_partitioned in (
            ("slice", "NOT is_source"),
            ("source_slice", "is_source"),
        ):
            hash_slice = f"array(pmod(xxhash64(doc_id, start), n_{name}s))"
            all_slices = f"sequence(0, n_{name}s - 1)"
            spans = spans.withColumn(
                name,
                F.explode(F.expr(f"if({is_partitioned}, {hash_slice}, {all_slices})")),
            )
        tile_key = ["key", "slice", "source_slice"]
        tiles = spans.repartition(
            shuffle_partitions(words.sparkSession), *tile_key
        ).groupBy(*tile_key)
        return tiles.applyInArrow(search_tile, PASSAGES_SCHEMA)

    def _aligned(self, pairs: DataFrame, words: DataFrame, store: Store) -> DataFrame:
        """Align span pairs using an excerpt of each text, to avoid copying a long text for every pair."""
        seed_words = self.seed_words
        min_words = self.min_words
        edit_share = self.edit_share

        def align_excerpts(packed_pairs: pa.Array, target_lengths: pa.Array) -> dict:
            hashes, bounds = from_list_array(unpack_sequences(packed_pairs, np.int32))
            sides = (
                bounds[:-1],
                split_points := bounds[:-1] + target_lengths.to_numpy(),
            ), (split_points, bounds[1:])
            texts = [
                (
                    hashes[ranges(starts, ends - starts)],
                    lengths_to_bounds(ends - starts),
                )
                for starts, ends in sides
            ]
            alignments = [[]] * len(packed_pairs)
            for row in np.flatnonzero(may_align(*texts, min_words, edit_share)):
                target, source = (
                    hashes[starts[row] : ends[row]].tolist() for starts, ends in sides
                )
                alignments[row] = align_texts(
                    target, source, seed_words, min_words, edit_share
                )
            return {"aligned": alignments}

        for start, end in (("start", "end"), ("source_start", "source_end")):
            pairs = pairs.withColumn(
                start, F.greatest(F.col(start) - min_words, F.lit(0))
            )
            pairs = pairs.withColumn(end, F.col(end) + min_words)
        pairs = _with_island_id(pairs, ["doc_id", "source_id"])
        pairs = _with_island_id(pairs, ["doc_id", "source_id", "island"], "source_")
        bound_aggs = [F.min(name).alias(name) for name in ("start", "source_start")]
        bound_aggs += [F.max(name).alias(name) for name in ("end", "source_end")]
        pairs = store(
            pairs.groupBy("doc_id", "source_id", "island", "source_island").agg(
                *bound_aggs
            )
        )

        excerpts = join_bucketed(
            pairs, words.withColumnRenamed("doc_id", "source_id"), "source_id", "doc_id"
        )
        excerpts = excerpts.withColumn(
            "source", _slice_packed_words(F.col("source_start"), F.col("source_end"))
        )
        excerpts = excerpts.drop("words").join(words, "doc_id")
        excerpts = excerpts.withColumn(
            "own", _slice_packed_words(F.col("start"), F.col("end"))
        ).drop("words")
        inputs = [
            F.concat("own", "source").alias("words"),
            F.expr("length(own) DIV 4 AS n_own"),
        ]
        aligned_pairs = with_text_columns(
            excerpts, align_excerpts, _ALIGNED_SCHEMA, inputs
        )
        return aligned_pairs.withColumn("found", F.explode("aligned")).selectExpr(
            "doc_id",
            "start + found.start AS start",
            "start + found.end AS end",
            "source_id",
            "source_start + found.source_start AS source_start",
            "source_start + found.source_end AS source_end",
            "found.n_edits",
        )


def _shuffle_widths(n_partitions: int) -> list[int]:
    """Return the number of partitions per range at each shuffle level needed to reach ``n_partitions``."""
    widths = [1]
    while widths[0] * _FAN_OUT < n_partitions:
        widths.insert(0, widths[0] * _FAN_OUT)
    return widths


def _shuffle_seeds(
    words: DataFrame, selector: SeedSelector, partitions: range
) -> DataFrame:
    """Return the seeds in ``partitions`` as ``SEEDS_SCHEMA`` rows.

    With many partitions, seeds are first shuffled into partition ranges, as in a radix sort.
    """
    first_width, *remaining_widths = _shuffle_widths(len(partitions))

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in pieces(batch.columns))
        seed_chunks = (
            selector.seeds(unpack_sequences(hashes, np.int32), doc_ids, partitions)
            for hashes, doc_ids in chunks
        )
        yield from partition_seeds(seed_chunks, partitions, first_width)
        release_memory()

    def repartition_seeds(
        batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        yield from partition_seeds(map(occurrences, batches), partitions, width)
        release_memory()

    seeds = words.select("words", "doc_id").mapInArrow(extract_seeds, SEEDS_SCHEMA)
    for width in remaining_widths:
        by_range = seeds.hint("rebalance", "part").sortWithinPartitions("part")
        seeds = by_range.mapInArrow(
            partial(repartition_seeds, width=width), SEEDS_SCHEMA
        )
    return seeds


def _with_first_document(spans: DataFrame, store: Store) -> DataFrame:
    """Return the spans whose key occurs in multiple documents, with the key's span count as ``n``.

    ``first_id`` is the lowest of those document ids, and ``firsts`` lists the key's positions in it. Nearly
    all keys have few spans and are handled by window functions in one sort. Only hot keys use a salted join.
    """
    aggs = {"first_id": F.min("doc_id"), "last_id": F.max("doc_id"), "n": F.count("*")}
    first_spans = F.collect_list(
        F.expr(
            "if(doc_id = first_id, struct(start AS source_start, end AS source_end), NULL)"
        )
    )
    hot_keys = find_hot_keys(spans, "key", _MAX_GATHERED)

    key_window = Window.partitionBy("key")
    cold_spans = spans.where(~F.col("key").isin(hot_keys))
    cold_spans = cold_spans.withColumns(
        {name: agg.over(key_window) for name, agg in aggs.items()}
    )
    shared_spans = cold_spans.where("first_id != last_id").withColumn(
        "firsts", first_spans.over(key_window)
    )
    if hot_keys:
        hot_spans = store(spans.where(F.col("key").isin(hot_keys)))
        key_stats = store(
            hot_spans.groupBy("key").agg(
                *[agg.alias(name) for name, agg in aggs.items()]
            )
        )
        key_stats = join_lookup(
            hot_spans, key_stats.where("first_id != last_id"), "key", spread_by="doc_id"
        )
        key_stats = store(
            key_stats.groupBy("key", *aggs).agg(first_spans.alias("firsts"))
        )
        shared_spans = shared_spans.unionByName(
            join_counted(hot_spans, key_stats, "key", "n", spread_by="doc_id")
        )
    return shared_spans.drop("last_id")


def _with_island_id(spans: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    """Assign one island id to overlapping or adjacent spans in a group. ``prefix`` selects the span columns."""
    start = F.col(f"{prefix}start")
    end = F.col(f"{prefix}end")
    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("_is_new", start > prev_max_end).withColumn(
        f"{prefix}island", F.count_if("_is_new").over(window)
    )


def _filter_uncovered_spans(
    spans: DataFrame, passages: DataFrame, slack: int = 0
) -> DataFrame:
    """Return the spans that, padded by ``slack``, are not fully covered by their document's passages.

    The document's merged passage ranges are added as ``cuts``.
    """
    coverage = _with_island_id(passages, ["doc_id"]).groupBy("doc_id", "island")
    coverage = coverage.agg(
        F.struct(F.min("start").alias("low"), F.max("end").alias("high")).alias("cut")
    )
    annotated_spans = spans.join(
        coverage.groupBy("doc_id").agg(F.collect_list("cut").alias("cuts")),
        "doc_id",
        "left",
    )
    is_covered = (
        f"exists(cuts, cut -> cut.low <= start - {slack} AND end + {slack} <= cut.high)"
    )
    return annotated_spans.where(f"{is_covered} IS NOT TRUE")


def _hash_words(docs: DataFrame) -> DataFrame:
    def hash_texts(texts: pa.Array) -> dict:
        words = split_words(texts)
        positional_hashes = mix64(
            words.hashes + count_remaining_words(words.bounds).view(np.uint64)
        )
        return {
            "n_words": np.diff(words.bounds),
            "fingerprint": set_fingerprints(positional_hashes, words.bounds),
            "words": pack_sequences(words.hashes.astype(np.int32), words.bounds),
        }

    return with_text_columns(
        docs, hash_texts, "n_words int, fingerprint binary, words binary"
    ).drop("text")


def _slice_packed_words(start: Column, end: Column) -> Column:
    """Slice the packed ``words`` column, which uses four bytes per word."""
    return F.substring("words", 4 * start + 1, 4 * (end - start))


def _to_flat_positions(positions: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Convert per-text word positions to indices into the flattened word array."""
    values, list_bounds = from_list_array(positions)
    return values + bounds[segment_ids(list_bounds)]


def _covered_word_mask(words: Words, starts: pa.Array, ends: pa.Array) -> np.ndarray:
    return _range_mask(
        _to_flat_positions(starts, words.bounds),
        _to_flat_positions(ends, words.bounds),
        len(words.hashes),
    )


def _range_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true inside any of the ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


def _mark_internal_repeats(
    words: Words, is_removed: np.ndarray, min_words: int
) -> np.ndarray:
    """Extend the mask to other occurrences, in the same text, of any removed run of ``min_words`` words."""
    starts = np.flatnonzero(count_remaining_words(words.bounds) >= min_words)
    cum_removed = lengths_to_bounds(is_removed)
    ngrams = (
        gram_hashes(words.hashes, words.bounds, min_words)
        + segment_ids(words.bounds).view(np.uint64)
    )[starts]
    is_fully_removed = (
        cum_removed[starts + min_words] - cum_removed[starts] == min_words
    )
    repeat_starts = starts[~is_fully_removed][
        np.isin(ngrams[~is_fully_removed], ngrams[is_fully_removed])
    ]
    return is_removed | _range_mask(
        repeat_starts, repeat_starts + min_words, len(is_removed)
    )


def _remove_words(texts: pa.Array, words: Words, is_removed: np.ndarray) -> pa.Array:
    data, bounds = text_bytes(texts)
    next_start = np.minimum(
        np.append(words.start, len(data))[1:], bounds[segment_ids(words.bounds) + 1]
    )
    is_kept = np.ones(len(data), bool)
    is_kept[ranges(words.start[is_removed], (next_start - words.start)[is_removed])] = (
        False
    )
    offsets = lengths_to_bounds(segment_sums(is_kept, bounds)).astype(np.int32)
    kept_bytes = np.frombuffer(data, np.uint8)[is_kept]
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(kept_bytes)
    )
