"""Joins on nullable or skewed keys."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.schema import quoted
from orderloom.session import get_skew_threshold, shuffle_partitions

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input column.
MergeableAggregate = tuple[Callable[[Column | str], Column], Column | str]

_SALT = "_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def detect_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the skewed keys in ``rows``, or None if there are none.

    A key is skewed if its row count exceeds both the skew threshold and half the average partition
    size. Rows are counted per key once. With P shuffle partitions at most 2P keys can qualify, which
    bounds what is collected. A hash collision only causes a group to be split unnecessarily.
    """
    max_keys = 2 * shuffle_partitions(rows.sparkSession)
    threshold = get_skew_threshold(rows.sparkSession)
    key_hash = F.xxhash64(*keys)
    top_keys = (
        rows.groupBy(key_hash)
        .count()
        .where(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .take(max_keys)
    )
    total_rows = rows.count() if top_keys else 0
    skewed_hashes = [
        hash_value for hash_value, n_rows in top_keys if n_rows * max_keys > total_rows
    ]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None


def compute_salt_counts(
    counts: DataFrame, keys: Sequence[str], count: str, min_rows: int
) -> Column | None:
    """Return an expression for the number of salts per key, or None if no key needs salting.

    ``counts`` holds the row count per key. Each salt targets at most half the average partition size
    or ``min_rows``, whichever is larger. With P shuffle partitions, at most 2P keys are collected,
    and they get fewer than 4P salts in total.
    """
    limit = 2 * shuffle_partitions(counts.sparkSession)
    top_keys = (
        counts.where(F.col(count) > min_rows)
        .orderBy(F.desc(count))
        .select(F.xxhash64(*keys), count)
        .take(limit)
    )
    rows_per_salt = (
        max(min_rows, counts.agg(F.sum(count)).first()[0] / limit) if top_keys else 0
    )
    hashes_by_n_salts = defaultdict(list)
    for key_hash, n_rows in top_keys:
        if n_rows > rows_per_salt:
            hashes_by_n_salts[2 ** math.ceil(math.log2(n_rows / rows_per_salt))].append(
                key_hash
            )
    cases = [
        F.when(F.xxhash64(*keys).isin(hashes), n_salts)
        for n_salts, hashes in hashes_by_n_salts.items()
    ]
    return F.coalesce(*cases, F.lit(1)).cast("bigint") if cases else None


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    n_salts: Column | None,
    spread_by: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join with salting to distribute skewed keys across tasks. Supports inner, left, semi and anti joins.

    A hash of ``spread_by`` assigns each row to one of its key's ``n_salts`` salts (see
    ``compute_salt_counts``), and the ``lookup`` rows are replicated for every salt.
    """
    join = null_safe_join if nulls_match else type(rows).join
    if n_salts is None:
        return join(rows, lookup, list(keys), how)
    salted = rows.withColumn(_SALT, F.pmod(F.xxhash64(*spread_by), n_salts))
    replicated = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return join(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def infer_salt_counts(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Count rows per key and derive the salt counts with ``compute_salt_counts``."""
    return compute_salt_counts(
        rows.groupBy(*keys).count(),
        keys,
        "count",
        get_skew_threshold(rows.sparkSession),
    )


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a null-safe join, salting the keys that are skewed in ``rows``."""
    return salted_join(
        rows,
        lookup,
        keys,
        infer_salt_counts(rows, keys),
        spread_by,
        how,
        nulls_match=True,
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    aggs: Mapping[str, MergeableAggregate],
    largest_group: int | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a large group into one task.

    Groups are salted by a hash of ``spread_by``. Partial aggregates are computed per salt, merged per
    group and joined back on the keys and salt. This scans ``rows`` twice, so a plain window is used
    if ``largest_group``, an upper bound on group size, is given and within the skew threshold.
    """
    spark = rows.sparkSession
    window = Window.partitionBy(*keys)
    if largest_group is not None and largest_group <= get_skew_threshold(spark):
        return rows.withColumns(
            {
                name: agg_fn(column).over(window)
                for name, (agg_fn, column) in aggs.items()
            }
        )
    salted = rows.withColumn(
        _SALT, F.pmod(F.xxhash64(*spread_by), F.lit(4 * shuffle_partitions(spark)))
    )
    partial = salted.groupBy(*keys, _SALT).agg(
        *[agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()]
    )
    merged = partial.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return null_safe_join(salted, merged, [*keys, _SALT]).drop(_SALT)
