"""Stable shard assignment by jump consistent hashing, implemented with native Spark expressions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). Each key seeds an
increasing pseudo-random sequence of shard numbers and is assigned the last one below the shard count.
No lookup table is needed. Adding a shard moves a proportional share of rows to it from every existing
shard, and no rows move between existing shards.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.offsets import ShuffledGroups
from orderloom.sources.sinks import replace_table

# Multiplier of the 64-bit linear congruential generator used in the published algorithm.
_MULTIPLIER = 2862933555777941757

_LOW_32_MASK = (1 << 32) - 1


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit key, or null for a null key. Bit-exact with other implementations."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError("the number of shards must be between 1 and 2**31 - 1")

    def jump(acc: Column) -> Column:
        state = _next_state(acc["state"])
        jump_factor = F.lit(float(1 << 31)) / (F.shiftrightunsigned(state, 33) + 1)
        return _jump_state(
            state,
            shard=acc["target"],
            target=F.floor((acc["target"] + 1) * jump_factor),
        )

    # A key needs about ln(n) jumps on average and n in the worst case. Two nested loops cover the
    # worst case with only about 2 * sqrt(n) no-op iterations.
    iterations = F.sequence(F.lit(0), F.lit(math.isqrt(n_shards - 1)))

    def make_loop(step):
        return lambda initial: F.aggregate(
            iterations,
            initial,
            lambda acc, _: F.when(acc["target"] < n_shards, step(acc)).otherwise(acc),
        )

    zero = F.lit(0).cast("bigint")
    final_state = make_loop(make_loop(jump))(
        _jump_state(key.cast("bigint"), shard=zero, target=zero)
    )
    return F.when(key.isNotNull(), final_state["shard"].cast("int"))


def shard_for_key(key: str, n_shards: int) -> Column:
    """Return the shard for a key column of any type. Null keys are hashed like any other value."""
    return jump_hash(F.xxhash64(key), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, determined only by ``key`` and ``n_shards``, and ``slot``, the zero-based index within it.

    Slots are ordered by a hash of ``id_col``, so row order is pseudo-random and shards of any size are
    numbered in parallel. No rows are dropped: rows with equal or null keys share a shard, and rows with
    equal or null ids get adjacent slots, ordered deterministically by content. No text column is required.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input produces empty output.
    """
    df = df.withColumn("shard", shard_for_key(key, n_shards))
    # The shard is never null, but without the coalesce Spark computes it a second time to filter out nulls.
    shards = ShuffledGroups(
        df, F.coalesce("shard", F.lit(0)), F.xxhash64(F.lit("slot"), id_col), F.lit(1)
    )
    return shards.with_offset("slot", shards.cell_totals())


def write_shards(
    df: DataFrame, target: str, n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Overwrite ``target`` with the ``assign_shards`` output, partitioned by shard, and return the written rows."""
    return replace_table(
        assign_shards(df, n_shards, key).sortWithinPartitions("shard", "slot"),
        target,
        ["shard"],
    )


def find_rows_to_reshard(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows whose shard changes with the number of shards, with ``shard`` and ``new_shard``."""
    shard_columns = {
        "shard": shard_for_key(key, n_shards),
        "new_shard": shard_for_key(key, new_n_shards),
    }
    return df.withColumns(shard_columns).where("shard != new_shard")


def _jump_state(state: Column, shard: Column, target: Column) -> Column:
    return F.struct(state.alias("state"), shard.alias("shard"), target.alias("target"))


def _next_state(state: Column) -> Column:
    """Compute ``state * _MULTIPLIER + 1`` modulo 2**64, using 32-bit halves to avoid overflow errors in ANSI mode."""
    # Treating the multiplier's low half as signed keeps every partial product within 63 bits.
    multiplier_high = (_MULTIPLIER + (1 << 31)) >> 32
    multiplier_low = _MULTIPLIER - (multiplier_high << 32)

    def get_low_bits(value: Column) -> Column:
        return value.bitwiseAND(_LOW_32_MASK)

    high = F.shiftrightunsigned(state, 32)
    low = get_low_bits(state)
    result_low = low * multiplier_low + 1
    result_high = (
        F.shiftright(result_low, 32)
        + get_low_bits(high * multiplier_low)
        + get_low_bits(low * multiplier_high)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(get_low_bits(result_low))
