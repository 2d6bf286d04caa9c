"""Compute running totals in pseudo-random order within arbitrarily large groups."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.schema import quoted
from orderloom.session import shuffle_partitions

_CELL_KEY = ["_group", "_cell"]


@dataclass(frozen=True)
class ShuffledGroups:
    """Rows grouped by the non-null key ``group`` and ordered by the 64-bit hash ``position``.

    Each group is split into hash ranges (cells), several per task. Cell totals determine each cell's start
    offset, so row-level windows only span a single cell. Row order is independent of the number of cells.
    """

    rows: DataFrame
    group: Column
    position: Column
    amount: Column

    def cell_totals(self) -> DataFrame:
        """Return the sum of ``amount`` as ``_total`` for each ``_group`` and ``_cell``."""
        return (
            self._in_cells().groupBy(*_CELL_KEY).agg(F.sum(self.amount).alias("_total"))
        )

    def with_offset(self, output_col: str, cell_totals: DataFrame) -> DataFrame:
        """Add the sum of ``amount`` over preceding rows in the group, breaking ``position`` ties by content hash."""
        df = self._in_cells().drop("_start")
        cell_offsets = _compute_cell_offsets(cell_totals).drop("_total")
        return (
            df.join(cell_offsets, _CELL_KEY)
            .withColumn(output_col, self._offset(df))
            .drop(*_CELL_KEY, "_start")
        )

    def with_part_before(
        self, output_col: str, cutoffs: DataFrame, cell_totals: DataFrame
    ) -> DataFrame:
        """Add the portion of each row's ``amount`` that falls before its group's cutoff offset, ``_cut``.

        ``cutoffs`` has one row per ``_group`` and must be small enough to broadcast. Its extra columns are
        added to the result, and unmatched groups are dropped. Only cells containing a cutoff are shuffled and sorted.
        """
        boundary_cells = _compute_cell_offsets(cell_totals).join(
            F.broadcast(cutoffs), "_group"
        )
        boundary_cells = boundary_cells.where(
            "_start <= _cut AND _cut < _start + _total"
        )
        boundary_cells = boundary_cells.select(
            *cutoffs.columns, "_start", F.col("_cell").alias("_cut_cell")
        )
        df = self._in_cells().drop(*boundary_cells.drop("_group").columns)
        joined_df = df.join(F.broadcast(boundary_cells), "_group")
        zero = F.lit(0)

        full_amount_or_zero = F.when(
            F.expr("_cell < _cut_cell"), self.amount
        ).otherwise(zero)
        amount_before_cutoff = F.least(
            self.amount, F.greatest(F.col("_cut") - self._offset(df), zero)
        )
        non_boundary_df = joined_df.where("_cell != _cut_cell").withColumn(
            output_col, full_amount_or_zero
        )
        boundary_df = joined_df.where("_cell = _cut_cell").withColumn(
            output_col, amount_before_cutoff
        )
        return non_boundary_df.union(boundary_df).drop(
            *_CELL_KEY, "_start", "_cut", "_cut_cell"
        )

    def _offset(self, df: DataFrame) -> Column:
        """Return an expression for each row's offset within its group. Evaluating it requires the cell's ``_start``."""
        window = _cumulative_window(
            Window.partitionBy(*_CELL_KEY).orderBy(
                self.position, _content_hash(df.drop(*_CELL_KEY))
            )
        )
        return F.col("_start") + F.sum(self.amount).over(window) - self.amount

    def _in_cells(self) -> DataFrame:
        cell_bits = (4 * shuffle_partitions(self.rows.sparkSession)).bit_length()
        return self.rows.withColumns(
            {"_group": self.group, "_cell": F.shiftright(self.position, 64 - cell_bits)}
        )


def _compute_cell_offsets(cell_totals: DataFrame) -> DataFrame:
    window = _cumulative_window(Window.partitionBy("_group").orderBy("_cell"))
    return cell_totals.withColumn(
        "_start", F.sum("_total").over(window) - F.col("_total")
    )


def _cumulative_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _content_hash(df: DataFrame) -> Column:
    return F.xxhash64(
        *[
            quoted(name)
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
    )
