"""Collect small results to the driver with an enforced row limit."""

from pyspark.sql import DataFrame, Row


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as settings or model parameters, raising if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
