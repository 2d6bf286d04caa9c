"""Join, deduplication and materialization helpers shared by the corpus-level operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import salted_join, compute_salt_counts
from orderloom.schema import quoted
from orderloom.session import configured, shuffle_partitions, get_unset_defaults
from orderloom.sources.workspace import materialize, scratch

Store = Callable[[DataFrame], DataFrame]

# Config key for the row limit up to which narrow numeric tables are broadcast instead of shuffled.
MAX_BROADCAST_ROWS = "spark.orderloom.maxBroadcastRows"

# Keys with at most this many rows are never worth salting.
_MIN_HOT_ROWS = 1000

# A bitmap filter uses this many bits per key, stored in Spark's 4 kB bitmaps and capped at 64 MB in total.
_BITMAP_FILTER_BITS_PER_KEY = 32
_BITMAP_BITS = 1 << 15
_MAX_SIEVE_BITS = 1 << 29

_STEP_SPARK_CONF = {
    # A materialized step is never recomputed, so its shuffle files can be deleted as soon as it is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default a batch holds 10,000 texts, and both the JVM and Python keep off-heap copies of it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Vectored reads use a thread pool in which each thread keeps an off-heap buffer the size of a row group.
    "parquet.hadoop.vectored.io.enabled": "false",
}


@contextmanager
def stages(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame in the shared directory until the context exits."""
    with configured(spark, get_unset_defaults(spark, _STEP_SPARK_CONF)), scratch(
        spark
    ) as store:
        yield store


def join_counted(
    rows: DataFrame, stored: DataFrame, key: str, count: str, spread_by: str
) -> DataFrame:
    """Join to a materialized table with per-key row counts in ``count``, salting hot keys by ``spread_by``."""
    return salted_join(
        rows,
        stored,
        [key],
        compute_salt_counts(stored, [key], count, _MIN_HOT_ROWS),
        [spread_by],
    )


def join_spread(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Like ``join_counted``, but compute the per-key row counts first."""
    n_salts = compute_salt_counts(
        rows.groupBy(key).count(), [key], "count", _MIN_HOT_ROWS
    )
    return salted_join(rows, lookup, [key], n_salts, [spread_by], how)


def join_bucketed(
    rows: DataFrame, bucketed_table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Like ``join_spread``, for a table bucketed by ``key``. Only that table's hot-key rows are shuffled."""
    n_salts = compute_salt_counts(
        rows.groupBy(key).count(), [key], "count", _MIN_HOT_ROWS
    )
    if n_salts is None:
        return rows.join(bucketed_table, key)
    hot_rows = salted_join(
        rows.where(n_salts > 1),
        bucketed_table.where(n_salts > 1),
        [key],
        n_salts,
        [spread_by],
    )
    return rows.where(n_salts == 1).join(bucketed_table, key).unionByName(hot_rows)


def find_hot_keys(stored: DataFrame, key: str, min_rows: int) -> list:
    """Return keys with over ``min_rows`` rows, including all that also exceed half the average partition size.

    With P shuffle partitions, one scan yields at most 2P candidates, so the many rare keys are never shuffled.
    """
    # 1e-4 is the minimum support that freqItems accepts.
    support = max(1 / (2 * shuffle_partitions(stored.sparkSession)), 1e-4)
    counts = (
        stored.where(F.col(key).isin(stored.freqItems([key], support).first()[0]))
        .groupBy(key)
        .count()
    )
    return [row[0] for row in counts.where(F.col("count") > min_rows).collect()]


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether a materialized table of fixed-width rows is small enough to broadcast."""
    return stored.count() <= int(
        stored.sparkSession.conf.get(MAX_BROADCAST_ROWS, "200000")
    )


def join_lookup(
    rows: DataFrame,
    stored: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str = "",
) -> DataFrame:
    """Join to a materialized lookup table of fixed-width rows.

    Small tables are broadcast. Otherwise, hot keys are salted by ``spread_by`` if it is given.
    """
    if is_broadcastable(stored):
        return rows.join(F.broadcast(stored), key, how)
    return (
        join_spread(rows, stored, key, spread_by, how)
        if spread_by
        else rows.join(stored, key, how)
    )


def join_sparse_lookup(
    rows: DataFrame, stored: DataFrame, key: str, how: str, spread_by: str = ""
) -> DataFrame:
    """Like ``join_lookup``, for wide rows (such as texts) that mostly have no match."""
    if is_broadcastable(stored):
        return rows.join(F.broadcast(stored), key, how)
    return join_with_bitmap_filter(rows, stored, key, how, spread_by)


def join_with_bitmap_filter(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, spread_by: str = ""
) -> DataFrame:
    """Run an inner, left, semi or anti join that shuffles only the rows that may have a match.

    The filter is a broadcast bitmap of the hashed keys of ``lookup``. Rows that pass it are joined exactly,
    so a false positive only costs a shuffled row. The filter is skipped if the keys outnumber its bits.
    """

    def join(candidates: DataFrame) -> DataFrame:
        return (
            join_spread(candidates, lookup, key, spread_by, how)
            if spread_by
            else candidates.join(lookup, key, how)
        )

    n_keys = lookup.count()
    if n_keys > _MAX_SIEVE_BITS:
        return join(rows)
    # Cast to the lookup key's type, because equal numbers of different widths hash differently.
    key_hash = F.xxhash64(F.col(key).cast(lookup.schema[key].dataType))
    bit_index = F.pmod(
        key_hash, F.lit(min(_BITMAP_FILTER_BITS_PER_KEY * n_keys + 1, _MAX_SIEVE_BITS))
    )
    bucket = F.floor(bit_index / _BITMAP_BITS)
    bit_offset = (bit_index % _BITMAP_BITS).cast("int")
    bitmaps = lookup.groupBy(bucket.alias("_number")).agg(
        F.bitmap_construct_agg(bit_offset).alias("_bitmap")
    )
    byte = F.conv(
        F.hex(F.substring("_bitmap", F.shiftright(bit_offset, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_hit = F.coalesce(F.getbit(byte, bit_offset % 8) == 1, F.lit(False))
    with_bitmaps = (
        rows.drop("_bitmap")
        .withColumn("_number", bucket)
        .join(F.broadcast(bitmaps), "_number", "left")
    )
    hits, misses = (
        with_bitmaps.where(condition).drop("_number", "_bitmap")
        for condition in (is_hit, ~is_hit)
    )
    return (
        join(hits)
        if how in ("inner", "semi")
        else join(hits).unionByName(misses, allowMissingColumns=True)
    )


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id, choosing the one whose JSON sorts first. All rows with a null id are kept.

    Duplicates are detected from the id column alone, and only the duplicated rows are grouped.
    """
    counts = rows.where(F.col(id_column).isNotNull()).groupBy(id_column).count()
    duplicate_ids = counts.where("count > 1").select(id_column)
    if not duplicate_ids.count():
        return rows
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    row_struct = F.struct(*map(quoted, rows.columns))
    duplicate_groups = join_sparse_lookup(
        rows, duplicate_ids, id_column, "semi"
    ).groupBy(id_column)
    deduplicated = duplicate_groups.agg(
        F.min_by(row_struct, F.to_json(row_struct)).alias("row")
    ).select("row.*")
    return deduplicated.unionByName(
        join_sparse_lookup(rows, duplicate_ids, id_column, "anti")
    )


def find_exact_duplicates(rows: DataFrame, id_column: str, store: Store) -> DataFrame:
    """Return ids that share a ``fingerprint``, with their group's lowest id (``original``) and size (``n_copies``)."""
    fingerprints = rows.select(id_column, "fingerprint")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min(id_column).alias("original"), F.count("*").alias("n_copies")
    )
    duplicate_groups = store(groups.where("n_copies > 1 AND fingerprint IS NOT NULL"))
    return store(
        join_lookup(
            fingerprints, duplicate_groups, "fingerprint", spread_by=id_column
        ).drop("fingerprint")
    )


def drop_exact_duplicates(
    rows: DataFrame, duplicates: DataFrame, id_column: str
) -> DataFrame:
    """Drop the duplicates reported by ``find_exact_duplicates``, keeping each group's original."""
    ids_to_drop = duplicates.where(F.col(id_column) != F.col("original")).select(
        id_column
    )
    return join_sparse_lookup(rows, ids_to_drop, id_column, "anti")


def with_original_id(
    rows: DataFrame, duplicates: DataFrame, id_column: str
) -> DataFrame:
    """Add ``original`` and ``n_copies`` from ``find_exact_duplicates``. A unique row is its own original."""
    defaults = {
        "original": F.coalesce("original", id_column),
        "n_copies": F.coalesce("n_copies", F.lit(1)),
    }
    return join_lookup(rows, duplicates, id_column, "left").withColumns(defaults)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the columns, wide enough that collisions are negligible at any practical scale."""
    return F.struct(
        *[F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low")]
    )
