"""Exact Jaccard similarity self-join of documents on word shingles, using the size-aware algorithm.

See Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). With
shingles sorted by ascending frequency, two matching sets share one shingle within a short prefix of
each, and two shingles within a prefix that is one longer. Small sets enumerate the two-element
subsets of their prefix and become candidates only if they share a subset. Large sets would have too
many subsets, so they scan the inverted lists of single shingles. The size boundary between small
and large sets is chosen to minimize the estimated cost.

Each stage is materialized:

1. Deduplicate identical sets, keeping the minimum id.
2. Prune sets that have too many unique shingles to match any other set. This removes most sets.
3. Sort the shingles of the remaining sets by frequency, and generate subset or single-shingle
   signatures from their prefixes.
4. Group the inverted lists with the same minimum document id into a block. Each set is shuffled
   once to each of its blocks, where lists are scanned and pairs verified locally, so candidate
   pairs are never shuffled.
5. Split blocks too large for one task into slices, replicating the block's most representative
   member to each. Near-duplicates are linked within slices, and only the members outside the
   block's largest component are compared across slices.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    lengths_to_bounds,
    set_fingerprints,
    segment_sums,
    to_list_array,
)
from orderloom.llm.batches import arrow_schema, with_text_columns
from orderloom.llm.shingles import (
    LINKS_SCHEMA,
    JaccardThreshold,
    find_tile_links,
    build_shingle_sets,
)
from orderloom.llm.tables import (
    Store,
    find_exact_duplicates,
    join_counted,
    join_lookup,
    join_sparse_lookup,
    deduplicate_by_id,
    stages,
    with_original_id,
    drop_exact_duplicates,
)
from orderloom.llm.tiles import TILE_KEY, replicate_to_tiles, assign_slice
from orderloom.operators.components import connected_components
from orderloom.sources.workspace import materialize

# Stage 2 samples shingles by hash range: the fraction of unique shingles a matching set may have, plus this margin.
# The margin only affects how many non-matching sets are pruned at that stage.
_PROBE_MARGIN = 0.15

# Per-member overhead, in shingles, added to a slice's weight. This also bounds the number of members per slice.
_MEMBER_WEIGHT = 250


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle yields
    a single shingle. A null text or one without words has an empty set, which matches nothing. The
    threshold is inclusive, and texts are not truncated. Rows are deduplicated by ``doc_id``, rows with
    a null id are dropped, other columns are ignored, and empty input produces empty output.

    ``boundary`` overrides the maximum size of a small set, and ``slice_shingles`` is about half the
    number of shingles a task holds. Neither affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    boundary: int | None = None
    slice_shingles: int = 500_000

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its connected component's minimum id."""
        with stages(docs.sparkSession) as store:
            blocks = self._blocks(docs, store)
            roots = self._roots(blocks, store).withColumnRenamed("node", "original")
            joined = join_lookup(
                with_original_id(blocks.sizes, blocks.copies, "doc_id"),
                roots,
                "original",
                "left",
                "doc_id",
            )
            result = joined.select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "original").alias("component_id"),
            )
            return materialize(result, "jaccard-components")

    def links(self, docs: DataFrame) -> DataFrame:
        """Return every matching pair as ``doc_id``, a smaller ``other_id`` and ``jaccard``.

        Among documents with identical sets, the minimum id gets all their links and the rest link only to it.
        """
        with stages(docs.sparkSession) as store:
            blocks = self._blocks(docs, store)
            sliced = blocks.sized_members().withColumn(
                "slice", assign_slice("doc_id", F.col("n_slices"))
            )
            tiles = replicate_to_tiles(
                sliced.withColumn("component", F.col("doc_id")), F.col("n_slices")
            )
            links = self._link(tiles, blocks.sets, every_link=True).selectExpr(
                "greatest(doc_id, other_id) AS doc_id",
                "least(doc_id, other_id) AS other_id",
                "jaccard",
            )
            duplicate_links = blocks.copies.where("doc_id != original").selectExpr(
                "doc_id", "original", "1D"
            )
            return materialize(links.distinct().union(duplicate_links), "jaccard-links")

    @property
    def _rule(self) -> JaccardThreshold:
        return JaccardThreshold.of(self.threshold)

    def _blocks(self, docs: DataFrame, store: Store) -> "_Blocks":
        docs = deduplicate_by_id(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text").where(
                "doc_id IS NOT NULL"
            ),
            "doc_id",
        )
        sketches = store(self._sketches(docs))
        duplicates = find_exact_duplicates(sketches, "doc_id", store)
        candidate_ids = store(
            self._able_to_link(drop_exact_duplicates(sketches, duplicates, "doc_id"))
        )
        sets = store(
            self._sets(join_sparse_lookup(docs, candidate_ids, "doc_id", "semi"))
        )

        prefixes = store(self._prefixes(sets, store))
        boundary = (
            choose_size_boundary(prefixes) if self.boundary is None else self.boundary
        )
        members = store(self._members(self._signatures(prefixes, boundary), store))
        hub = F.max_by("doc_id", "typicality").alias("hub")
        large_blocks = members.groupBy("leader").agg(
            F.sum("weight").alias("block_weight"), hub
        )
        large_blocks = store(
            large_blocks.where(F.col("block_weight") > self.slice_shingles)
        )
        large_blocks = large_blocks.withColumn(
            "n_slices", self._n_slices(F.col("block_weight"))
        )
        return _Blocks(
            sketches.select("doc_id", "n_shingles"),
            duplicates,
            sets,
            members,
            large_blocks,
        )

    def _sketches(self, docs: DataFrame) -> DataFrame:
        """Compute each set's size, fingerprint and ``probes``, the shingles in the hash range sampled by stage 2."""
        n_words = self.shingle_words
        probe_fraction = 1 - self.threshold + _PROBE_MARGIN

        def compute_sketches(texts: pa.Array) -> dict:
            shingles, bounds = build_shingle_sets(texts, n_words)
            is_probe = shingles <= min(int(probe_fraction * 2**64), 2**64 - 1)
            probes = to_list_array(
                shingles[is_probe].view(np.int64),
                lengths_to_bounds(segment_sums(is_probe, bounds)),
            )
            return {
                "n_shingles": np.diff(bounds),
                "fingerprint": set_fingerprints(shingles, bounds),
                "probes": probes,
            }

        schema = "n_shingles bigint, fingerprint binary, probes array<bigint>"
        return with_text_columns(docs, compute_sketches, schema).drop("text")

    def _able_to_link(self, sketches: DataFrame) -> DataFrame:
        """Return the ids of sets that can still reach the threshold after excluding their unique probes."""
        probes = sketches.select("doc_id", F.explode("probes").alias("probe"))
        unique = (
            probes.groupBy("probe")
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
            .where("n = 1")
        )
        sizes = sketches.select("doc_id", "n_shingles").join(
            unique.groupBy("doc_id").count(), "doc_id", "left"
        )
        size = F.col("n_shingles")
        return sizes.where(
            (size > 0) & self._rule.is_within_reach(size - F.zeroifnull("count"), size)
        ).select("doc_id")

    def _sets(self, docs: DataFrame) -> DataFrame:
        n_words = self.shingle_words

        def compute_sets(texts: pa.Array) -> dict:
            shingles, bounds = build_shingle_sets(texts, n_words)
            return {
                "n_shingles": np.diff(bounds),
                "shingles": to_list_array(shingles.view(np.int64), bounds),
            }

        return with_text_columns(
            docs, compute_sets, "n_shingles bigint, shingles array<bigint>"
        ).drop("text")

    def _prefixes(self, sets: DataFrame, store: Store) -> DataFrame:
        """Build each set's prefix: enough of its ``n_shared`` shared shingles, rarest first, that any match has two."""
        postings = sets.select(
            "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
        )
        counts = store(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("frequency"))
            .where("frequency > 1")
        )
        shared = join_counted(
            postings, counts, "shingle", "frequency", spread_by="doc_id"
        )
        ordered = shared.groupBy("doc_id", "n_shingles").agg(
            F.count("*").alias("n_shared"),
            F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias(
                "prefix"
            ),
        )
        size = F.col("n_shingles")
        n_shared = F.col("n_shared")
        prefix = F.filter(
            "prefix",
            lambda _, pos: self._rule.is_within_reach(n_shared - pos + 1, size),
        )
        return ordered.where(self._rule.is_within_reach(n_shared, size)).withColumn(
            "prefix", prefix
        )

    def _signatures(self, prefixes: DataFrame, boundary: int) -> DataFrame:
        """Return one row per set and signature; ``room`` is the maximum overlap if a pair first matches there."""
        rule = self._rule
        size = F.col("n_shingles")
        n_shared = F.col("n_shared")
        prefix = F.col("prefix.shingle")

        def make_entry(signature: Column, max_overlap: Column) -> Column:
            return F.struct(signature.alias("signature"), max_overlap.alias("room"))

        def make_subset_entries(second: Column, pos: Column) -> Column:
            preceding = F.slice(prefix, 1, pos)
            return F.transform(
                preceding,
                lambda first: make_entry(F.xxhash64(first, second), n_shared - pos + 1),
            )

        subsets = F.flatten(F.transform(prefix, make_subset_entries))
        singles = F.transform(
            prefix, lambda shingle, pos: make_entry(shingle, n_shared - pos)
        )
        # Also index a small set by single shingles if it could match a large set, or if one shared shingle is enough.
        is_indexed = rule.is_within_reach(
            size, F.lit(boundary + 1).cast("bigint")
        ) | rule.is_within_reach(1, size)
        entries = F.concat(
            F.when(size <= boundary, subsets).otherwise(F.array()),
            F.when(is_indexed, singles).otherwise(F.array()),
        )
        # Edits add rare shingles, so the source of many near-duplicates has the highest minimum shingle frequency.
        typicality = (
            F.when(n_shared == size, F.col("prefix.frequency")[0])
            .otherwise(1)
            .alias("typicality")
        )
        exploded = prefixes.select(
            "doc_id", "n_shingles", typicality, F.inline(entries)
        )
        return exploded.where(rule.is_within_reach(F.col("room"), size))

    def _members(self, entries: DataFrame, store: Store) -> DataFrame:
        """Return one row per set and block, with its entries in the inverted lists whose minimum id is ``leader``."""
        # The smaller set of a pair needs at least the overlap it would need with a set of equal size.
        may_be_smaller = self._rule.is_met(
            F.col("room"), F.col("n_shingles"), F.col("n_shingles")
        )
        list_stats = entries.groupBy("signature").agg(
            F.min("doc_id").alias("leader"),
            F.count("*").alias("length"),
            F.bool_or(may_be_smaller).alias("may_link"),
        )
        list_stats = store(list_stats.where("length > 1 AND may_link").drop("may_link"))
        block_entries = join_counted(
            entries, list_stats, "signature", "length", spread_by="doc_id"
        )
        return (
            block_entries.groupBy(
                "leader",
                "doc_id",
                "typicality",
                (F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
            )
            .agg(F.collect_list(F.struct("signature", "room")).alias("entries"))
            .withColumns(
                {
                    "signatures": F.col("entries.signature"),
                    "rooms": F.col("entries.room"),
                }
            )
            .drop("entries")
        )

    def _roots(self, blocks: "_Blocks", store: Store) -> DataFrame:
        """Map each linked set to its component's minimum id, in the format returned by ``connected_components``."""
        # Assign each member of a large block to two slices so that components connect across slices.
        slices = F.array_distinct(
            F.array(
                *[assign_slice("doc_id", F.col("n_slices"), seed) for seed in (1, 2)]
            )
        )
        slices = F.when(
            F.expr("doc_id = hub"), F.expr("sequence(0, n_slices - 1)")
        ).otherwise(slices)
        sliced = blocks.sized_members().withColumn("slice", F.explode(slices))
        tiles = sliced.withColumns(
            {"component": F.col("doc_id"), **dict.fromkeys(TILE_KEY, F.col("slice"))}
        )
        roots = connected_components(self._edges(tiles, blocks.sets))
        if blocks.large.isEmpty():
            return roots
        cross_edges = store(
            self._edges(self._open_tiles(blocks, roots, store), blocks.sets)
        )
        return (
            roots
            if cross_edges.isEmpty()
            else connected_components(cross_edges.union(roots))
        )

    def _open_tiles(
        self, blocks: "_Blocks", roots: DataFrame, store: Store
    ) -> DataFrame:
        """Build tiles covering every pair in a large block, except pairs within its largest component."""
        members = join_lookup(
            blocks.members, blocks.large.select("leader"), "leader", spread_by="doc_id"
        )
        members = join_lookup(
            members, roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        members = members.withColumn("component", F.coalesce("root", "doc_id"))
        component_weights = members.groupBy("leader", "component").agg(
            F.sum("weight").alias("weight")
        )
        layouts = component_weights.groupBy("leader").agg(
            F.max_by("component", "weight").alias("largest"),
            self._n_slices(F.max("weight")).alias("n_settled"),
            self._n_slices(F.sum("weight") - F.max("weight")).alias("n_open"),
        )
        members = join_lookup(
            members, store(layouts.where("n_open > 0")), "leader", spread_by="doc_id"
        )

        is_open = F.expr("component != largest")
        n_open = F.col("n_open")
        n_settled = F.col("n_settled")
        slice_id = F.when(is_open, assign_slice("doc_id", n_open)).otherwise(
            n_open + assign_slice("doc_id", n_settled)
        )
        return replicate_to_tiles(
            members.withColumn("slice", slice_id),
            F.when(is_open, n_open + n_settled).otherwise(n_open),
        )

    def _edges(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        return self._link(tiles, sets, every_link=False).selectExpr(
            "doc_id AS node", "other_id AS other"
        )

    def _link(self, tiles: DataFrame, sets: DataFrame, every_link: bool) -> DataFrame:
        rule = self._rule
        schema = arrow_schema(LINKS_SCHEMA)

        def find_links(tile: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(find_tile_links(tile, rule, every_link), schema)

        # Members of the same slice are compared in the diagonal tile, which pairs the slice with itself.
        side = F.when(
            F.col(TILE_KEY[0]) == F.col(TILE_KEY[1]), F.col("doc_id")
        ).otherwise(F.col("slice"))
        members = tiles.select(
            "leader",
            *TILE_KEY,
            "doc_id",
            "component",
            side.alias("side"),
            "signatures",
            "rooms",
        )
        return (
            members.join(sets.drop("n_shingles"), "doc_id")
            .groupBy("leader", *TILE_KEY)
            .applyInArrow(find_links, LINKS_SCHEMA)
        )

    def _n_slices(self, weight: Column) -> Column:
        return F.ceil(weight / self.slice_shingles).cast("int")


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the size cutoff for subset enumeration that minimizes the estimated inverted list entries visited.

    The cost of scanning inverted lists is the total frequency of a set's prefix shingles. Subset lists
    are shorter by a factor estimated from its two rarest shingles: the number of sets that start with
    both, divided by the number that contain the first. Sizes are bucketed by powers of sqrt(2).
    """
    length = F.size("prefix").cast("double")
    rarest_pair = F.slice("prefix.shingle", 1, 2)
    mean_frequency = (
        F.aggregate("prefix.frequency", F.lit(0.0), lambda acc, n: acc + n) / length
    )
    group_costs = prefixes.groupBy(
        F.ceil(2 * F.log2("n_shingles")).alias("size_class"), F.xxhash64(rarest_pair)
    ).agg(
        F.max("n_shingles").alias("size"),
        F.sum((length - 1) * mean_frequency).alias("scanning"),
        F.sum(
            length * (length - 1) / 2 * mean_frequency / F.col("prefix.frequency")[0]
        ).alias("enumerating"),
        F.count("*").alias("n_alike"),
    )
    size_classes = group_costs.groupBy("size_class").agg(
        F.max("size"), F.expr("sum(scanning - n_alike * enumerating)")
    )
    _, sizes, savings = zip((None, 0, 0.0), *sorted(size_classes.collect()))
    return sizes[np.cumsum(savings).argmax()]


@dataclass(frozen=True)
class _Blocks:
    """Materialized results of stages 1 to 4; ``large`` lists the blocks with more than one slice."""

    sizes: DataFrame
    copies: DataFrame
    sets: DataFrame
    members: DataFrame
    large: DataFrame

    def sized_members(self) -> DataFrame:
        """Return ``members`` joined with their block's ``n_slices``."""
        return join_lookup(self.members, self.large, "leader", "left", "doc_id").fillna(
            1, ["n_slices"]
        )
