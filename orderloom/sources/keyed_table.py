"""A Parquet table that supports overwriting rows by country partition or by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.sources.sinks import (
    read_table,
    replace_partitions,
    replace_table,
    list_updates,
    table_exists,
    write_update,
)
from orderloom.sources.workspace import scratch


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table partitioned by country and updated by ``key``, which need not be unique.

    An update writes only the affected keys and their new rows, which ``read_table`` merges with the
    base partitions. Other Parquet readers see updates only after compaction, which runs after
    ``compact_after`` updates or when ``compact`` is called.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    compact_after: int = 16

    def create(self, df: DataFrame) -> DataFrame:
        """Create or overwrite the table with ``df`` and return the rows read back from storage."""
        return replace_table(df, self.path, ["country"])

    def read(self, schema: StructType) -> DataFrame:
        """Read the table, selecting the columns in ``schema``."""
        self._require_stored()
        return read_table(self.spark, self.path, schema)

    def replace_countries(self, countries: Sequence[str], df: DataFrame) -> DataFrame:
        """Replace all rows for ``countries`` with ``df`` and return the full table."""
        if not list_updates(self.spark, self.path):
            return replace_partitions(
                df, self.path, ["country"], [[country] for country in countries]
            )
        # Uncompacted updates would override new partitions, so update every affected key instead.
        with scratch(self.spark) as materialize:
            df = materialize(df)
            outdated_df = self.read(df.schema).where(F.col("country").isin(*countries))
            return self.replace_keys(
                materialize(outdated_df.unionByName(df).select(*self.key).distinct()),
                df,
            )

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> DataFrame:
        """Replace all rows matching ``keys_df`` with ``df`` and return the full table.

        Keys with no replacement rows are deleted. ``keys_df`` is read twice, so materialize it first.
        """
        self._require_stored()
        if not keys_df.isEmpty():
            write_update(keys_df.select(*self.key), df, self.path)
        needs_compaction = (
            len(list_updates(self.spark, self.path)) >= self.compact_after
        )
        return self.compact(df.schema) if needs_compaction else self.read(df.schema)

    def compact(self, schema: StructType | None = None) -> DataFrame:
        """Merge all updates into the country partitions and return the table."""
        return self.create(read_table(self.spark, self.path, schema))

    def _require_stored(self) -> None:
        if not table_exists(self.spark, self.path):
            raise FileNotFoundError(
                f"no table at {self.path}; build it before updating it"
            )
