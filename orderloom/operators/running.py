"""Skew-tolerant running aggregates within groups.

A window sends each group to a single task, and adaptive query execution cannot split it. A shared
point-of-sale address or a null address can account for a large share of all orders, so skewed groups
are range-partitioned into slices. Each slice is windowed independently and then merged with the
totals of the preceding slices. Other groups use a plain window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.joins import (
    MergeableAggregate,
    detect_skewed_keys,
    null_safe_join,
)
from orderloom.session import shuffle_partitions
from orderloom.sources.workspace import materialize

_SLICE = "_slice"
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (coarse to fine) and sorted by ``order`` (ascending, nulls first, no ties allowed)."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def stored_and_sliced(self) -> Self:
        """Materialize the rows to avoid recomputation, then detect and slice the skewed groups."""
        df = materialize(self.rows, "ordered-rows")
        return replace(self, rows=df).sliced(detect_skewed_keys(df, self.keys))

    def sliced(self, is_skewed: Column | None) -> Self:
        """Range-partition the groups matching ``is_skewed`` into slices of roughly equal size."""
        if is_skewed is None:
            return self
        n_partitions = shuffle_partitions(self.rows.sparkSession)
        partitioned = self.rows.where(is_skewed).repartitionByRange(
            n_partitions, *self.keys, *self.order
        )
        # Range boundaries are nondeterministic across evaluations, so materialize to keep slice IDs stable.
        slices = materialize(
            partitioned.withColumn(_SLICE, F.spark_partition_id()), "slices"
        )
        return replace(
            self,
            rows=self.rows.where(~is_skewed).unionByName(
                slices, allowMissingColumns=True
            ),
        )

    def where(self, condition: Column) -> Self:
        """Filter the rows, preserving their slice assignments."""
        return replace(self, rows=self.rows.where(condition))

    def preceding(self, **aggs: MergeableAggregate) -> Self:
        """Add aggregates over the rows before each row, null for a group's first row."""
        window = (
            self._within_slice()
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._accumulate(aggs, window, F.asc(_SLICE))

    def following(self, **aggs: MergeableAggregate) -> Self:
        """Add aggregates over the rows after each row, null for a group's last row."""
        desc_window = self._within_slice().orderBy(*map(F.desc, self.order))
        return self._accumulate(
            aggs, desc_window.rowsBetween(Window.unboundedPreceding, -1), F.desc(_SLICE)
        )

    def result(self) -> DataFrame:
        """Return the DataFrame with all added aggregates, dropping the internal slice column."""
        return self.rows.drop(_SLICE)

    def _is_sliced(self) -> bool:
        return _SLICE in self.rows.columns

    def _within_slice(self) -> WindowSpec:
        # Put the highest-cardinality key first: Spark sorts fastest when the first key resolves comparisons.
        return Window.partitionBy(
            *reversed(self.keys), *([_SLICE] if self._is_sliced() else [])
        )

    def _accumulate(
        self,
        aggs: Mapping[str, MergeableAggregate],
        window: WindowSpec,
        slice_order: Column,
    ) -> Self:
        df = self.rows.withColumns(
            {
                name: agg_fn(column).over(window)
                for name, (agg_fn, column) in aggs.items()
            }
        )
        if not self._is_sliced():
            return replace(self, rows=df)

        slice_totals = (
            self.rows.where(F.col(_SLICE).isNotNull())
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()]
            )
        )
        prior_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(slice_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset_columns = {
            f"_carried_{name}": agg_fn(name).over(prior_slices)
            for name, (agg_fn, _) in aggs.items()
        }
        offsets = slice_totals.withColumns(
            {**offset_columns, "_slices_before": F.count("*").over(prior_slices)}
        )
        # Safe to broadcast: only groups crossing a range boundary need offsets, at most one row per shuffle partition.
        offsets = F.broadcast(
            offsets.where("_slices_before > 0").select(
                *self.keys, _SLICE, *offset_columns
            )
        )
        df = null_safe_join(df, offsets, [*self.keys, _SLICE], "left")
        merged = {
            name: _MERGE_FUNCTIONS[agg_fn](df[name], df[f"_carried_{name}"])
            for name, (agg_fn, _) in aggs.items()
        }
        return replace(self, rows=df.withColumns(merged).drop(*offset_columns))
