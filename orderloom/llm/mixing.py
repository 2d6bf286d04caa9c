"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents are concatenated in a seeded order and repeated up to the repeat limit. The
resulting token stream is split into equal-sized blocks. Each block position in the mix is a seat,
allocated to the source with the highest quotient ``target / (2 * allocated blocks + 1)``. Consecutive
seats form a shard, so every shard has integer quotas that approximate the overall mix. A source fills
its seats from the start of its stream, and a seeded permutation maps blocks to seats.
"""

import heapq
import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.offsets import ShuffledGroups
from orderloom.operators.bounded import collect_at_most
from orderloom.operators.joins import null_safe_join
from orderloom.sources.tables import create_literal_df
from orderloom.sources.workspace import materialize

Source = str | None

# The plan holds one quota per source and shard. Cap the total because the plan is broadcast.
_MAX_QUOTAS = 2_000_000

# For a small corpus, shrink blocks until the average source has this many, so rounding does not skew the mix.
_MIN_BLOCKS_PER_SOURCE = 1000

_PLAN_SCHEMA = """source string, source_size bigint, target double,
           _seats struct<taken: bigint, count: bigint, stride: bigint, shift: bigint, shard_ends: array<bigint>>"""


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    ``weights`` is a source-to-weight mapping, or a callable that builds one from the sorted sources (null last).
    """

    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    )
    # Size of the mix as a multiple of the total size of all sources.
    budget: float = 1.0
    max_repeats: int = 3
    block_size: int = 2048
    n_shards: int = 16
    seed: int = 0


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's token allocation, given ``doc_id``, ``source`` and ``size`` (in tokens).

    Adds the ``source_size`` and ``target`` of the row's source, ``pieces`` (shard, block within the
    source, first token and token count) and ``taken``, the total token count of those pieces.
    At most one document per source is truncated.

    All rows are returned. Null is treated as a separate source, and sources without a weight get no
    tokens. A null, zero or negative size counts as 0 and is never sampled. Duplicate rows and rows
    with a null id are treated as ordinary documents. Quotient ties go to the source that sorts first.
    Existing columns with an output column's name are replaced. Empty input produces empty output.
    """
    mix = _MixPlan.of(
        docs.drop("source_size", "target", "pieces", "taken", "_seats"), config
    )
    planned_df = null_safe_join(
        mix.streams.with_offset("_offset", mix.cells), F.broadcast(mix.plan), ["source"]
    )
    pieces = _split_at_block_boundaries(mix.streams.amount, mix.block_size)
    sampled_tokens = F.aggregate(
        "pieces", F.lit(0).cast("bigint"), lambda acc, piece: acc + piece["n_tokens"]
    )
    return (
        planned_df.withColumn("pieces", pieces)
        .withColumn("taken", sampled_tokens)
        .drop("_offset", "_seats")
    )


def expand_mixed_rows(mixed_df: DataFrame) -> DataFrame:
    """Replicate each ``mix_sources`` output row ``taken / size`` times, rounding half up."""
    return _replicate_rows(mixed_df, F.col("taken"), F.col("size"))


def sample_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``expand_mixed_rows(mix_sources(...))``, including edge cases, without the added columns.

    Prefer this for wide rows, such as full texts. The mix consists of full passes over each source's stream
    plus a partial pass up to a cutoff, so only rows near the cutoff are shuffled. The rest are replicated in place.
    """
    mix = _MixPlan.of(docs, config)
    cutoffs = mix.plan.where("source_size > 0").withColumn("_group", mix.streams.group)
    cutoffs = cutoffs.selectExpr(
        "_group",
        "_seats.taken div source_size AS _passes",
        "_seats.taken % source_size AS _cut",
    )
    df = mix.streams.with_part_before("_part", cutoffs, mix.cells)
    size = mix.streams.amount
    return _replicate_rows(df, F.col("_passes") * size + F.col("_part"), size).drop(
        "_passes", "_part"
    )


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: Fraction
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no target exceeds its cap."""
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(map(Fraction, weights))
    nonzero_weights = [
        (Fraction(weight), index) for index, weight in enumerate(weights) if weight
    ]
    for weight, index in sorted(
        nonzero_weights, key=lambda entry: caps[entry[1]] / entry[0]
    ):
        targets[index] = min(Fraction(caps[index]), total * weight / remaining_weight)
        total = total - targets[index]
        remaining_weight = remaining_weight - weight
    return targets


def sainte_lague(
    votes: Sequence[Fraction], caps: Sequence[int], n_seats: int
) -> list[int]:
    """Return seat counts per party, awarding each seat to the highest quotient among parties below their cap."""
    # Rounding with a common divisor yields a valid intermediate state of the sequential algorithm.
    # Choosing a divisor that leaves one open seat per party skips all but the last few iterations.
    initial_shares = allocate_capped_targets(
        votes, caps, Fraction(max(n_seats - len(votes), 0))
    )
    seats = [math.floor(share + Fraction(1, 2)) for share in initial_shares]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * seats[party] + 1), party

    heap = sorted(make_heap_entry(party) for party, vote in enumerate(votes) if vote)
    remaining_seats = n_seats - sum(seats)
    while heap and remaining_seats:
        _, party = heapq.heappop(heap)
        if seats[party] < caps[party]:
            seats[party], remaining_seats = seats[party] + 1, remaining_seats - 1
            heapq.heappush(heap, make_heap_entry(party))
    return seats


@dataclass(frozen=True)
class _MixPlan:
    """Per-source token streams, their materialized cell totals, and one ``_PLAN_SCHEMA`` row per source."""

    streams: ShuffledGroups
    cells: DataFrame
    plan: DataFrame
    block_size: int

    @classmethod
    def of(cls, docs: DataFrame, config: MixConfig) -> Self:
        size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
        # Prefix non-null sources so that the empty string can represent null.
        group_key = F.coalesce(
            F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
        )
        streams = ShuffledGroups(
            docs, group_key, F.xxhash64(F.lit(config.seed), "doc_id"), size
        )
        cells = materialize(streams.cell_totals(), "mix-cells")
        totals = collect_at_most(
            cells.groupBy("_group").sum("_total"),
            _MAX_QUOTAS // config.n_shards,
            "sources",
        )
        totals.sort(key=lambda row: (not row[0], row[0]))
        block_size, plan = _build_plan(
            {key[1:] if key else None: total for key, total in totals}, config
        )
        return cls(
            streams,
            cells,
            create_literal_df(docs.sparkSession, plan, _PLAN_SCHEMA),
            block_size,
        )


def _replicate_rows(df: DataFrame, sampled_tokens: Column, size: Column) -> DataFrame:
    n_copies = F.coalesce(F.round(F.try_divide(sampled_tokens, size)), F.lit(0)).cast(
        "int"
    )
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), n_copies))).drop(
        "_copy"
    )


def _build_plan(
    sizes: Mapping[Source, int], config: MixConfig
) -> tuple[int, list[tuple]]:
    """Return the block size and one ``_PLAN_SCHEMA`` row per source."""
    weights = (
        config.weights(list(sizes)) if callable(config.weights) else config.weights
    )
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    caps = [config.max_repeats * size for size in sizes.values()]
    budget = Fraction(str(config.budget)) * sum(sizes.values())
    targets = allocate_capped_targets(
        [weights.get(source, 0) for source in sizes], caps, budget
    )

    block_size = max(
        1,
        min(
            config.block_size,
            sum(targets) // (_MIN_BLOCKS_PER_SOURCE * max(len(sizes), 1)),
        ),
    )
    # Count the final partial block of a source at its cap. Otherwise a tiny source would get no blocks.
    block_caps = [math.ceil(Fraction(cap, block_size)) for cap in caps]
    votes = [
        block_cap if target == cap else target / block_size
        for target, cap, block_cap in zip(targets, caps, block_caps)
    ]
    # Adding seats never reduces a source's allocation, so cumulative seat counts are non-decreasing across shards.
    cumulative_seats = [
        round(sum(votes)) * shard // config.n_shards
        for shard in range(1, config.n_shards + 1)
    ]
    shard_ends = zip(
        *(sainte_lague(votes, block_caps, n_seats) for n_seats in cumulative_seats)
    )

    plan = []
    for (source, size), target, cap, ends in zip(
        sizes.items(), targets, caps, shard_ends
    ):
        allocation = {"taken": min(ends[-1] * block_size, cap), "shard_ends": ends}
        allocation |= _seeded_permutation(max(ends[-1], 1), f"{config.seed}/{source!r}")
        plan.append((source, size, float(target), allocation))
    return block_size, plan


def _seeded_permutation(count: int, seed: str) -> dict[str, int]:
    """Return the parameters of an affine permutation mapping block ``b`` to seat ``(b * stride + shift) % count``.

    The stride is bounded to avoid overflow.
    """
    rng, stride = random.Random(seed), 0
    while math.gcd(stride, count) != 1:
        stride = rng.randint(1, min(count, (1 << 62) // count))
    return {"count": count, "stride": stride, "shift": rng.randrange(count)}


def _split_at_block_boundaries(size: Column, block_size: int) -> Column:
    """Return the document's token ranges for each pass over its source's stream, split at block boundaries."""
    allocation = F.col("_seats")
    offset = F.col("_offset")

    def get_block_index(token_offset: Column) -> Column:
        return F.call_function("div", token_offset, F.lit(block_size))

    def split_into_pieces(start: Column) -> Column:
        end = F.least(start + size, allocation["taken"])

        def build_piece(block: Column) -> Column:
            seat = (block * allocation["stride"] + allocation["shift"]) % allocation[
                "count"
            ]
            piece_start = F.greatest(start, block * block_size)
            return F.struct(
                F.size(
                    F.filter(
                        allocation["shard_ends"], lambda shard_end: shard_end <= seat
                    )
                ).alias("shard"),
                block.alias("block"),
                (piece_start - start).alias("first_token"),
                (F.least(end, (block + 1) * block_size) - piece_start).alias(
                    "n_tokens"
                ),
            )

        return F.transform(
            F.sequence(get_block_index(start), get_block_index(end - 1)), build_piece
        )

    starts = F.when(
        (size > 0) & (offset < allocation["taken"]),
        F.sequence(offset, allocation["taken"] - 1, "source_size"),
    )
    return F.flatten(
        F.transform(
            starts.otherwise(F.array().cast("array<bigint>")), split_into_pieces
        )
    )
