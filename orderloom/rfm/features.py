"""Customer recency, frequency and monetary (RFM) features as of a list of snapshot dates.

To avoid joining orders to snapshots, each order is mapped to the span of snapshots it applies to.
Orders are aggregated per customer and span, and only those aggregates are exploded. This computes all
snapshots in one scan and handles skew, even when one email address has a third of all orders.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import truncate_to_day, timestamp_literal
from orderloom.functions.values import hundredths, is_non_empty
from orderloom.operators.orders import CUSTOMER_ORDERS_SQL, get_customer_orders
from orderloom.schema import CUSTOMER_KEY, ORDER_KEY
from orderloom.settings import SNAPSHOT_DATES
from orderloom.sources.sinks import replace_partitions
from orderloom.sources.tables import ORDER_LINES_SQL, order_lines
from orderloom.sources.workspace import materialize, new_temp_path

FEATURES = ("recency_days", "frequency", "monetary")
FEATURE_KEY = ("snapshot_date", *CUSTOMER_KEY)
FEATURE_SCHEMA = """snapshot_date date, country string, customer_email string,
                    recency_days int, frequency bigint, monetary double"""


def in_snapshots(dates: Sequence[date]) -> Column:
    """Return a predicate matching rows with one of the given snapshot dates."""
    return F.expr(f"snapshot_date IN ({_dates_sql(dates)})")


def customer_features(
    lines: DataFrame, snapshots: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Compute features from orders created before each snapshot, including later updates to those orders."""
    snapshots = _sorted_unique(snapshots)
    spans = get_customer_orders(lines, "total_paid").withColumns(
        {
            "first": _next_snapshot_index("created_at", snapshots),
            "end": F.lit(len(snapshots)),
        }
    )
    return _aggregate_span_features(spans, snapshots)


def point_in_time_features(
    lines: DataFrame, snapshots: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Compute features using only rows created and updated before each snapshot, to prevent data leakage."""
    snapshots = _sorted_unique(snapshots)
    cutoff = timestamp_literal(datetime.combine(snapshots[-1], time()))
    agg_funcs = {"created_at": F.min, "customer_email": F.min, "total_paid": F.max}
    order_updates = (
        lines.where((F.col("created_at") < cutoff) & (F.col("updated_at") < cutoff))
        .withColumn(
            "first", _next_snapshot_index("greatest(created_at, updated_at)", snapshots)
        )
        .groupBy("increment_id", "country", "first")
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
    )
    # Each order now has at most one row per snapshot, holding its updates since the previous snapshot.
    order_window = Window.partitionBy(*reversed(ORDER_KEY)).orderBy("first")
    spans = order_updates.select(
        "country",
        "first",
        F.lead("first", default=len(snapshots)).over(order_window).alias("end"),
        *[
            agg_func(name).over(order_window).alias(name)
            for name, agg_func in agg_funcs.items()
        ],
    )
    return _aggregate_span_features(
        spans.where(is_non_empty("customer_email")), snapshots
    )


def write_snapshots(df: DataFrame, target: str, snapshots: Sequence[date]) -> DataFrame:
    """Overwrite only the partitions for ``snapshots`` and return their rows as stored."""
    stored = replace_partitions(
        df, target, ["snapshot_date"], [[snapshot] for snapshot in snapshots]
    )
    return stored.where(in_snapshots(snapshots))


def features_as_integers() -> dict[str, Column]:
    """Return an integer-valued expression per feature (monetary in hundredths) for exact equality comparisons."""
    return {
        "recency_days": F.col("recency_days").cast("double"),
        "frequency": F.col("frequency").cast("double"),
        "monetary": hundredths("monetary"),
    }


def materialize_features(
    spark: SparkSession, data_dir: str, snapshots: Sequence[date]
) -> DataFrame:
    """Compute and materialize the features from ``data_dir`` for jobs that read them multiple times."""
    return materialize(
        customer_features(order_lines(spark, data_dir), snapshots), "features"
    )


def materialize_feature_values(
    spark: SparkSession, data_dir: str, snapshots: Sequence[date]
) -> DataFrame:
    """Like ``materialize_features``, but drop ``customer_email`` (most of the data size) for jobs that don't need it."""
    return materialize(
        customer_features(order_lines(spark, data_dir), snapshots).drop(
            "customer_email"
        ),
        "features",
    )


def rfm_features(
    spark: SparkSession,
    data_dir: str,
    snapshots: Sequence[date] = SNAPSHOT_DATES,
    target: str | None = None,
) -> DataFrame:
    """Write each customer's RFM features as of every snapshot, partitioned by snapshot date."""
    features = customer_features(order_lines(spark, data_dir), snapshots)
    return write_snapshots(
        features, target or new_temp_path(spark, "features"), snapshots
    )


def rfm_point_in_time(
    spark: SparkSession, data_dir: str, snapshots: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Compute point-in-time features for each snapshot, preventing leakage from later payments."""
    return point_in_time_features(order_lines(spark, data_dir), snapshots)


def _sorted_unique(snapshots: Sequence[date]) -> list[date]:
    if not snapshots:
        raise ValueError("at least one snapshot date is needed")
    return sorted(set(snapshots))


def _dates_sql(dates: Sequence[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in _sorted_unique(dates))


def _next_snapshot_index(time_sql: str, snapshots: Sequence[date]) -> Column:
    """Return the index of the first snapshot (at midnight) strictly after ``time_sql``, or ``len(snapshots)`` if none."""
    cases = " ".join(
        f"WHEN {time_sql} < TIMESTAMP_NTZ '{day}' THEN {index}"
        for index, day in enumerate(snapshots)
    )
    return F.expr(f"CASE {cases} ELSE {len(snapshots)} END")


def _aggregate_span_features(spans: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Aggregate ``spans`` into RFM features. Each input row is an order valid for snapshot indexes ``[first, end)``."""
    return (
        spans.where("first < end")
        .groupBy(*CUSTOMER_KEY, "first", "end")
        .agg(
            F.max(truncate_to_day("created_at")).alias("latest"),
            F.count("*").alias("orders"),
            F.sum(hundredths("total_paid")).alias("hundredths"),
        )
        .repartition(*CUSTOMER_KEY)
        .selectExpr(
            "*",
            f"explode(slice(array({_dates_sql(snapshots)}), first + 1, end - first)) AS snapshot_date",
        )
        .groupBy(*FEATURE_KEY)
        .agg(
            F.expr("datediff(snapshot_date, max(latest)) AS recency_days"),
            F.expr("sum(orders) AS frequency"),
            F.expr("sum(hundredths) / 100 AS monetary"),
        )
    )


# DuckDB reference queries, used only by tests to validate the Spark results.

_SNAPSHOTS_SQL = f"(SELECT unnest([{_dates_sql(SNAPSHOT_DATES)}]) AS snapshot_date)"

_FEATURE_COLUMNS_SQL = """
snapshot_date, country, customer_email, CAST(snapshot_date - CAST(max(created_at) AS DATE) AS INTEGER) AS recency_days,
count(*) AS frequency, coalesce(sum(round(total_paid * 100)), 0) / 100 AS monetary
"""

FEATURES_SQL = f"""
SELECT {_FEATURE_COLUMNS_SQL} FROM ({CUSTOMER_ORDERS_SQL}) JOIN {_SNAPSHOTS_SQL} ON created_at < snapshot_date
GROUP BY snapshot_date, country, customer_email
"""

POINT_IN_TIME_FEATURES_SQL = f"""
SELECT {_FEATURE_COLUMNS_SQL} FROM (
    SELECT snapshot_date, country, min(created_at) AS created_at, min(customer_email) AS customer_email,
           max(total_paid) AS total_paid
    FROM ({ORDER_LINES_SQL}) JOIN {_SNAPSHOTS_SQL} ON created_at < snapshot_date AND updated_at < snapshot_date
    GROUP BY snapshot_date, country, increment_id
) WHERE customer_email <> '' GROUP BY snapshot_date, country, customer_email
"""
