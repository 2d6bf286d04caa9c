"""Jobs that run user-supplied SQL and overwrite a Parquet table with the result."""

import re
import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.schema import quoted
from orderloom.sources.sinks import (
    is_plain_parquet,
    read_table,
    replace_table,
    require_disjoint_paths,
)

# Match quoted text and comments first so that braces inside them are never treated as placeholders.
_QUOTED_OR_PLACEHOLDER = re.compile(
    r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(?P<source>\{(?:source|0)?\})""",
    re.DOTALL,
)
_TABLE_BY_PATH = re.compile(r"\bparquet\.`((?:[^`]|``)+)`", re.IGNORECASE)


def parquet_at(path: str) -> str:
    """Return the SQL identifier for the Parquet table at ``path``."""
    return f"parquet.{quoted(path)}"


class SqlJob(ABC):
    """Base class for a transformation that writes to a destination. A failure leaves the previous output intact."""

    destination: str

    @abstractmethod
    def transform(self, spark: SparkSession) -> DataFrame:
        """Return the job's result as a lazy DataFrame, without writing it."""

    def load(self, df: DataFrame) -> DataFrame:
        """Overwrite the destination with ``df`` and return the stored table."""
        return replace_table(df, self.destination)

    def run(self, spark: SparkSession) -> DataFrame:
        """Run the transform and load steps and return the stored table."""
        return self.load(self.transform(spark))


@dataclass(frozen=True)
class TransformLoadJob(SqlJob):
    """A job whose SQL references its sources directly, for example with ``parquet_at``."""

    sql: str
    destination: str

    def transform(self, spark: SparkSession) -> DataFrame:
        return _run_sql(spark, self.sql)


@dataclass(frozen=True)
class EtlJob(SqlJob):
    """A job over one Parquet source, which its SQL can reference any number of times as ``{source}`` or ``{}``."""

    source: str
    sql: str
    destination: str

    def extract(self, spark: SparkSession) -> DataFrame:
        """Read the source table."""
        return read_table(spark, self.source)

    def transform(
        self, spark: SparkSession, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply the SQL to ``source_df`` if given, otherwise to the source table."""
        # Use a unique view name so that jobs can share a session.
        view_name = f"source_{uuid.uuid4().hex}"
        (self.extract(spark) if source_df is None else source_df).createTempView(
            view_name
        )
        sql = _QUOTED_OR_PLACEHOLDER.sub(
            lambda match: view_name if match["source"] else match[0], self.sql
        )
        try:
            return _run_sql(spark, sql)
        finally:
            spark.catalog.dropTempView(view_name)

    def load(self, df: DataFrame) -> DataFrame:
        """Overwrite the destination, raising an error if it overlaps the source."""
        require_disjoint_paths(df.sparkSession, self.destination, [self.source])
        return super().load(df)


def _run_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run ``sql``, rejecting tables that Spark SQL would read incompletely as plain Parquet."""
    for path in _TABLE_BY_PATH.findall(sql):
        if not is_plain_parquet(spark, path.replace("``", "`")):
            raise ValueError(
                f"{path} has an unfinished write or updates; rerun its job or compact it first"
            )
    return spark.sql(sql)
