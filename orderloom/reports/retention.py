"""Customer retention reports: cohorts, repeat purchase intervals and lifecycle flows.

Orders are first aggregated to one row per customer and month or day, so window partition size is
bounded by the number of periods, regardless of how many orders an email address has.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import truncate_to_day, truncate_to_month
from orderloom.functions.values import total
from orderloom.operators.calendar_fill import fill_missing_periods
from orderloom.operators.orders import CUSTOMER_ORDERS_SQL, get_customer_orders
from orderloom.schema import CUSTOMER_KEY
from orderloom.settings import LAST_LOADED_DAY
from orderloom.sources.tables import order_lines

ACTIVE_MONTHS = 3

_FLOWS = ("new", "retained", "reactivated", "lapsed")


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute customer count, revenue and retention by shop, first-order month and months since that month."""
    customer_months = (
        get_customer_orders(lines, "total_paid")
        .groupBy(*CUSTOMER_KEY, truncate_to_month("created_at").alias("month"))
        .agg(total("total_paid").alias("paid"))
        .withColumn(
            "cohort",
            F.min("month").over(Window.partitionBy("customer_email", "country")),
        )
    )
    cohort_size = F.max("n_customers").over(Window.partitionBy("country", "cohort"))
    return (
        customer_months.groupBy(
            "country",
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("month_no"),
        )
        .agg(F.count("*").alias("n_customers"), F.sum("paid").alias("paid"))
        .withColumn("retention", F.col("n_customers") / cohort_size)
    )


def compute_visit_intervals(lines: DataFrame) -> DataFrame:
    """Compute customer count, repeat count and days to the next purchase for each n-th purchase day."""
    visit_window = Window.partitionBy("customer_email", "country").orderBy("day")
    gap_counts = (
        get_customer_orders(lines)
        .select(*CUSTOMER_KEY, truncate_to_day("created_at").alias("day"))
        .distinct()
        .withColumns(
            {
                "visit_no": F.row_number().over(visit_window),
                "gap": F.datediff(F.lead("day").over(visit_window), "day"),
            }
        )
        .groupBy("country", "visit_no", "gap")
        .agg(F.count("*").alias("n"), F.count("gap").alias("returned"))
    )
    # Gaps are whole days, so the exact median can be computed from their histogram.
    return gap_counts.groupBy("country", "visit_no").agg(
        F.sum("n").alias("n_customers"),
        F.sum("returned").alias("n_returned"),
        F.expr("try_divide(sum(gap * n), sum(returned))").alias("mean_gap_days"),
        F.percentile("gap", 0.5, F.col("n")).alias("median_gap_days"),
    )


def compute_lifecycle_flows(
    lines: DataFrame, last_day: date, active_months: int = ACTIVE_MONTHS
) -> DataFrame:
    """Count new, retained, reactivated, lapsed and active customers per shop and month up to ``last_day``.

    A purchase keeps a customer active for ``active_months``, including the purchase month. They lapse
    in the following month unless they order again during it.
    """
    customer_window = Window.partitionBy("customer_email", "country").orderBy("month")
    gap_months = F.months_between("month", F.lag("month").over(customer_window))
    purchases = (
        get_customer_orders(lines)
        .select(*CUSTOMER_KEY, truncate_to_month("created_at").alias("month"))
        .distinct()
        .select(
            "country",
            "month",
            F.when(gap_months <= active_months, "retained")
            .when(gap_months > active_months, "reactivated")
            .otherwise("new")
            .alias("flow"),
            F.add_months("month", active_months).alias("due"),
            F.lead("month").over(customer_window).alias("next_month"),
        )
    )
    events_sql = "stack(2, month, flow, if(next_month <= due, NULL, due), 'lapsed') AS (month, flow)"
    flows = (
        purchases.selectExpr("country", events_sql)
        .where(F.col("month") <= last_day)
        .groupBy("country", "month")
        .agg(*[F.count_if(F.col("flow") == flow).alias(f"n_{flow}") for flow in _FLOWS])
    )
    active_count = F.sum(F.expr("n_new + n_reactivated - n_lapsed")).over(
        Window.partitionBy("country").orderBy("month")
    )
    return fill_missing_periods(
        flows, ["country"], "month", F.lit(last_day)
    ).withColumn("n_active", active_count)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each cohort of first-time customers."""
    return compute_cohort_retention(order_lines(spark, data_dir))


def repeat_order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers order again after each purchase day and the time between purchases."""
    return compute_visit_intervals(order_lines(spark, data_dir))


def customer_lifecycle(
    spark: SparkSession, data_dir: str, last_day: date = LAST_LOADED_DAY
) -> DataFrame:
    """Break down the monthly change in active customers into new, reactivated and lapsed customers."""
    return compute_lifecycle_flows(order_lines(spark, data_dir), last_day)


# DuckDB reference queries, used only by tests to validate the Spark results.

COHORT_RETENTION_SQL = f"""
WITH placed AS (
    SELECT *, CAST(date_trunc('month', min(created_at) OVER (PARTITION BY country, customer_email)) AS DATE) AS cohort
    FROM ({CUSTOMER_ORDERS_SQL})
), sizes AS (
    SELECT country, cohort, count(DISTINCT customer_email) AS size FROM placed GROUP BY ALL
)
SELECT country, cohort, CAST(date_diff('month', cohort, created_at) AS INTEGER) AS month_no,
       count(DISTINCT customer_email) AS n_customers, coalesce(sum(total_paid), 0) AS paid,
       count(DISTINCT customer_email) / min(size) AS retention
FROM placed JOIN sizes USING (country, cohort) GROUP BY ALL
"""

REPEAT_ORDER_INTERVALS_SQL = f"""
SELECT country, visit_no, count(*) AS n_customers, count(gap) AS n_returned,
       avg(gap) AS mean_gap_days, median(gap) AS median_gap_days
FROM (
    SELECT country, CAST(row_number() OVER visits AS INTEGER) AS visit_no, lead(day) OVER visits - day AS gap
    FROM (SELECT DISTINCT country, customer_email, CAST(created_at AS DATE) AS day FROM ({CUSTOMER_ORDERS_SQL}))
    WINDOW visits AS (PARTITION BY country, customer_email ORDER BY day)
) GROUP BY ALL
"""

LIFECYCLE_FLOWS_SQL = f"""
WITH purchases AS (
    SELECT DISTINCT country, customer_email, CAST(date_trunc('month', created_at) AS DATE) AS bought
    FROM ({CUSTOMER_ORDERS_SQL})
), months AS (
    SELECT country, unnest(generate_series(min(bought), DATE '{LAST_LOADED_DAY}', INTERVAL 1 MONTH))::DATE AS month
    FROM purchases GROUP BY country
), states AS (
    SELECT country, month, customer_email, bool_or(bought = month) AS buys,
           date_diff('month', max(bought) FILTER (bought < month), month) AS pause
    FROM months JOIN purchases USING (country)
    WHERE bought <= month AND month <= DATE '{LAST_LOADED_DAY}' GROUP BY country, month, customer_email
)
SELECT country, month, count(*) FILTER (pause IS NULL) AS n_new,
       count(*) FILTER (buys AND pause <= {ACTIVE_MONTHS}) AS n_retained,
       count(*) FILTER (buys AND pause > {ACTIVE_MONTHS}) AS n_reactivated,
       count(*) FILTER (NOT buys AND pause = {ACTIVE_MONTHS}) AS n_lapsed,
       count(*) FILTER (buys OR pause < {ACTIVE_MONTHS}) AS n_active
FROM states GROUP BY ALL
"""
