"""Partition a group's pairwise comparisons into tiles that each fit in one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEY = ("low_slice", "high_slice")


def assign_slice(id_column: str, n_slices: Column, seed: int = 0) -> Column:
    """Assign a zero-based slice by hashing the id, so that slices are balanced regardless of row contents."""
    return F.pmod(F.xxhash64(F.lit(seed), id_column), n_slices).cast("int")


def replicate_to_tiles(rows: DataFrame, n_paired_slices: Column) -> DataFrame:
    """Replicate each row to every tile that pairs its ``slice`` with one of the first ``n_paired_slices`` slices."""
    replicated = rows.withColumn(
        "_partner", F.explode(F.sequence(F.lit(0), (n_paired_slices - 1).cast("int")))
    )
    low = F.least("slice", "_partner")
    high = F.greatest("slice", "_partner")
    return replicated.withColumns(dict(zip(TILE_KEY, (low, high)))).drop("_partner")
