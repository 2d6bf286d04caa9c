"""Order status history: the periods that each order spent in each status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import SECONDS_PER_HOUR, truncate_to_day, seconds_between
from orderloom.operators.calendar_fill import fill_missing_periods
from orderloom.operators.running import OrderedGroups
from orderloom.schema import ORDER_KEY
from orderloom.settings import LAST_LOADED_DAY
from orderloom.sources.sinks import replace_table
from orderloom.sources.tables import ORDER_LINES_SQL, order_lines
from orderloom.sources.workspace import new_temp_path


def build_status_periods(lines: DataFrame) -> DataFrame:
    """Collapse each order's consecutive versions with the same status into one row per period.

    ``valid_to`` and ``next_status`` are null for the current period. Ties on ``updated_at`` take the maximum status.
    """
    versions = (
        lines.where("updated_at IS NOT NULL AND status IS NOT NULL")
        .groupBy("increment_id", "country", "updated_at")
        .agg(F.max("status").alias("status"))
    )
    return (
        OrderedGroups(versions, ORDER_KEY, ["updated_at"])
        .stored_and_sliced()
        .preceding(previous=(F.max, F.struct("updated_at", "status")))
        .where(~F.col("previous.status").eqNullSafe(F.col("status")))
        .preceding(earlier_periods=(F.sum, F.lit(1)))
        .following(next=(F.min, F.struct("updated_at", "status")))
        .result()
        .selectExpr(
            *ORDER_KEY,
            "cast(coalesce(earlier_periods, 0) + 1 AS int) AS period_no",
            "status",
            "updated_at AS valid_from",
            "next.updated_at AS valid_to",
            "next.status AS next_status",
        )
    )


def summarize_transitions(periods: DataFrame) -> DataFrame:
    """Aggregate the frequency and duration of each status transition; a null ``next_status`` marks open periods."""
    duration_hours = (
        seconds_between(F.col("valid_from"), F.col("valid_to")) / SECONDS_PER_HOUR
    )
    return (
        periods.groupBy("country", "status", "next_status")
        .agg(
            F.count("*").alias("n_periods"),
            F.avg(duration_hours).alias("mean_hours"),
            F.max(duration_hours).alias("max_hours"),
        )
        .withColumn(
            "share",
            F.col("n_periods")
            / F.sum("n_periods").over(Window.partitionBy("country", "status")),
        )
    )


def compute_daily_backlog(periods: DataFrame, last_day: date) -> DataFrame:
    """Count the orders entering and leaving each status per day, along with the end-of-day backlog.

    Dates range from a status's first occurrence to ``last_day``, or to the shop's last status change if that is later.
    """
    daily_changes = (
        periods.selectExpr(
            "country",
            "status",
            "stack(2, valid_from, true, valid_to, false) AS (moment, enters)",
        )
        .where("moment IS NOT NULL")
        .groupBy("country", "status", truncate_to_day("moment").alias("day"))
        .agg(
            F.expr("count_if(enters) AS n_entered"),
            F.expr("count_if(NOT enters) AS n_left"),
        )
    )
    end_date = F.greatest(
        F.max("day").over(Window.partitionBy("country")), F.lit(last_day)
    )
    backlog = F.sum(F.expr("n_entered - n_left")).over(
        Window.partitionBy("country", "status").orderBy("day")
    )
    return fill_missing_periods(
        daily_changes, ["country", "status"], "day", end_date
    ).withColumn("n_orders", backlog)


def order_status_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the status history table from each order's exported versions."""
    periods = build_status_periods(order_lines(spark, data_dir)).drop("next_status")
    return replace_table(periods, target or new_temp_path(spark, "status-history"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report status transitions and the time that orders spend in each status."""
    return summarize_transitions(build_status_periods(order_lines(spark, data_dir)))


def status_backlog(
    spark: SparkSession, data_dir: str, last_day: date = LAST_LOADED_DAY
) -> DataFrame:
    """Count the orders in each status per day to identify bottlenecks."""
    return compute_daily_backlog(
        build_status_periods(order_lines(spark, data_dir)), last_day
    )


# DuckDB reference queries, used only by tests to verify the code above.

STATUS_PERIODS_SQL = f"""
WITH versions AS (
    SELECT country, increment_id, updated_at, max(status) AS status FROM ({ORDER_LINES_SQL})
    WHERE updated_at IS NOT NULL AND status IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM versions
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY country, increment_id ORDER BY updated_at)
)
SELECT country, increment_id, CAST(row_number() OVER history AS INTEGER) AS period_no, status,
       updated_at AS valid_from, lead(updated_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY country, increment_id ORDER BY updated_at)
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT country, status, next_status, count(*) AS n_periods, avg(spent) AS mean_hours, max(spent) AS max_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY country, status) AS share
FROM (
    SELECT *, lead(status) OVER (PARTITION BY country, increment_id ORDER BY period_no) AS next_status,
           epoch(valid_to - valid_from) / 3600 AS spent
    FROM ({STATUS_PERIODS_SQL})
) GROUP BY country, status, next_status
"""

STATUS_BACKLOG_SQL = f"""
WITH periods AS (
    SELECT country, status, CAST(valid_from AS DATE) AS entered, CAST(valid_to AS DATE) AS ended
    FROM ({STATUS_PERIODS_SQL})
), spans AS (
    SELECT country, status, min(entered) AS first_day,
           greatest(max(max(entered)) OVER (PARTITION BY country), DATE '{LAST_LOADED_DAY}') AS last_day
    FROM periods GROUP BY country, status
), days AS (
    SELECT country, status, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT country, status, day, count(*) FILTER (entered = day) AS n_entered, count(*) FILTER (ended = day) AS n_left,
       count(*) FILTER (entered <= day AND (ended IS NULL OR ended > day)) AS n_orders
FROM days JOIN periods USING (country, status) GROUP BY ALL
"""
