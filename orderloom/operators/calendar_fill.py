"""Fill gaps in a time series of counts so that every period has a row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_periods(
    counts: DataFrame, keys: Sequence[str], period: str, last_period: Column
) -> DataFrame:
    """Zero-fill each group's missing periods, from its first period through ``last_period``.

    ``period`` is 'day' or 'month' and is also the name of the date column. All other non-key columns
    are counts. No input row may be later than ``last_period``.
    """
    step = F.expr(f"INTERVAL 1 {period}")
    start = F.col(period)
    end = F.coalesce(
        (F.lead(period).over(Window.partitionBy(*keys).orderBy(period)) - step).cast(
            "date"
        ),
        last_period,
    )
    exploded = counts.withColumn("_until", end).withColumn(
        "_each", F.explode(F.sequence(start, "_until", step))
    )
    count_columns = [name for name in counts.columns if name not in (*keys, period)]
    zero_filled = [
        F.when(F.col("_each") == start, F.col(name)).otherwise(0).alias(name)
        for name in count_columns
    ]
    return exploded.select(*keys, F.col("_each").alias(period), *zero_filled)
