"""Per-shop min-max scaling, which makes amounts in different currencies comparable."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import sql_nested_literal
from orderloom.operators.bounded import collect_at_most
from orderloom.rfm.features import (
    FEATURES,
    FEATURES_SQL,
    FEATURE_KEY,
    in_snapshots,
    materialize_features,
)
from orderloom.schema import to_ddl
from orderloom.settings import SNAPSHOT_DATES, TRAIN_DATES
from orderloom.sources.sinks import read_document, write_document
from orderloom.sources.workspace import new_temp_path

SCALED_FEATURES = ("recency_scaled", "frequency_scaled", "monetary_scaled")

_MAX_SHOPS = 1000

_SCALING_EXPRESSIONS = [
    f"coalesce(try_divide({name} - ranges.{name}[0], ranges.{name}[1] - ranges.{name}[0]), 0.5D) AS {scaled}"
    for name, scaled in zip(FEATURES, SCALED_FEATURES)
]


@dataclass(frozen=True)
class Scaling:
    """Min-max scaler that holds each feature's training minimum and maximum per country."""

    ranges: dict[str, dict[str, list[float]]]

    @classmethod
    def fit(cls, training_df: DataFrame) -> Self:
        """Fit a scaler to the per-country feature ranges of the training data."""
        range_exprs = [
            F.expr(f"array(double(min({name})), double(max({name}))) AS {name}")
            for name in FEATURES
        ]
        shops = collect_at_most(
            training_df.groupBy("country").agg(*range_exprs), _MAX_SHOPS, "shops"
        )
        return cls(
            {
                shop.country: {name: shop[name] for name in FEATURES}
                for shop in sorted(shops)
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the scaler saved at ``path``."""
        return cls(**read_document(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ranges so that later snapshots can be scaled without refitting."""
        write_document(spark, path, asdict(self))

    def require_ranges(self) -> Self:
        """Return this scaler, or raise ``ValueError`` if the training data was empty."""
        if not self.ranges:
            raise ValueError("there are no customers at the training dates")
        return self

    def apply(self, features: DataFrame) -> DataFrame:
        """Add the scaled columns (unclipped, 0.5 for constant features) and drop rows from unknown countries."""
        with_ranges = features.where(self.known_sql()).selectExpr(
            "*", self._ranges_sql()
        )
        return with_ranges.selectExpr("* EXCEPT (ranges)", *_SCALING_EXPRESSIONS)

    def query_sql(self, table: str) -> str:
        """Return the SQL equivalent of ``apply`` over ``table``, for models persisted as SQL."""
        subquery = (
            f"SELECT *, {self._ranges_sql()} FROM {table} WHERE {self.known_sql()}"
        )
        return f"SELECT * EXCEPT (ranges), {', '.join(_SCALING_EXPRESSIONS)} FROM ({subquery})"

    def known_sql(self) -> str:
        """Return a SQL predicate that matches countries with fitted ranges."""
        return f"array_contains({sql_nested_literal(list(self.ranges), 'array<string>')}, country)"

    def _ranges_sql(self) -> str:
        data_type = (
            f"map<string, struct<{to_ddl(dict.fromkeys(FEATURES, 'array<double>'))}>>"
        )
        return f"{sql_nested_literal(self.ranges, data_type)}[country] AS ranges"


def rfm_scaled_features(
    spark: SparkSession,
    data_dir: str,
    train_dates: Sequence[date] = TRAIN_DATES,
    ranges_path: str | None = None,
) -> DataFrame:
    """Fit and save a scaler on the training snapshots, then reload it and apply it to every snapshot."""
    features = materialize_features(spark, data_dir, [*SNAPSHOT_DATES, *train_dates])
    ranges_path = ranges_path or new_temp_path(spark, "scaling")
    Scaling.fit(features.where(in_snapshots(train_dates))).save(spark, ranges_path)
    return (
        Scaling.load(spark, ranges_path)
        .apply(features)
        .select(*FEATURE_KEY, *SCALED_FEATURES)
    )


# DuckDB reference queries, used only by tests to verify the Spark implementation above.

IS_TRAINING_SQL = (
    f"snapshot_date BETWEEN DATE '{TRAIN_DATES[0]}' AND DATE '{TRAIN_DATES[-1]}'"
)

SCALED_FEATURES_SQL = f"""
WITH features AS ({FEATURES_SQL}), ranges AS (
    SELECT country, {", ".join(f"min({name}) AS low_{name}, max({name}) AS high_{name}" for name in FEATURES)}
    FROM features WHERE {IS_TRAINING_SQL} GROUP BY country
)
SELECT snapshot_date, country, customer_email, {", ".join(
    f"coalesce(({name} - low_{name}) / nullif(high_{name} - low_{name}, 0), 0.5) AS {scaled}"
    for name, scaled in zip(FEATURES, SCALED_FEATURES)
)}
FROM features JOIN ranges USING (country)
"""
