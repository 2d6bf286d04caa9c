"""Exact ranks and percentiles from histograms, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import null_safe_join


def with_cumulative_counts(
    histogram: DataFrame,
    keys: Sequence[str],
    count_columns: Sequence[str] = ("n",),
    band_width: float = 4096,
) -> DataFrame:
    """Add ``<name>_below`` and ``<name>_total`` for each of ``count_columns``.

    ``histogram`` must have one row per ``keys`` and ``value``. Values are bucketed into bands of
    ``band_width``. One window runs within each band and another over the band totals, so each
    window partition holds only a small fraction of a group's distinct values.
    """
    banded = histogram.withColumn("_band", F.floor(F.col("value") / band_width))
    group_window = Window.partitionBy(*keys)
    band_window = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, 0
    )
    band_offsets = (
        banded.groupBy(*keys, "_band")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .select(
            *keys,
            "_band",
            *[
                (F.sum(name).over(band_window) - F.col(name)).alias(f"{name}_below")
                for name in count_columns
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_columns
            ],
        )
    )
    value_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_band_counts = {
        f"_{name}_in_band": F.sum(name).over(value_window) - F.col(name)
        for name in count_columns
    }
    counts_below = {
        f"{name}_below": F.expr(f"{name}_below + _{name}_in_band")
        for name in count_columns
    }
    joined = null_safe_join(
        banded.withColumns(in_band_counts), band_offsets, [*keys, "_band"]
    )
    return joined.withColumns(counts_below).drop("_band", *in_band_counts)


def percentile(percent: int, count: str = "n") -> Column:
    """Return an aggregate expression for the nearest-rank percentile over ``with_cumulative_counts`` output."""
    return F.expr(
        f"min(CASE WHEN ({count}_below + {count}) * 100 >= {percent} * {count}_total THEN value END)"
    )
