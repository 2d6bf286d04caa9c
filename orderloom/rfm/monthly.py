"""Monthly pipeline that ingests new export files and publishes customer segments."""

from dataclasses import dataclass, replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.audits.deliveries import get_shop_files
from orderloom.functions.dates import timestamp_literal, utc_now
from orderloom.functions.paths import to_storage_url
from orderloom.operators.joins import skew_safe_join
from orderloom.plans.admission import (
    FILE_KEY,
    IS_LOADED,
    classify_files,
    summarize_contents,
    parse_pending_files,
    read_ledger,
    finalize_outcomes,
)
from orderloom.plans.master_data import write_master_data
from orderloom.plans.resumable import Step, run_steps
from orderloom.rfm.drift import compute_feature_drift
from orderloom.rfm.evaluation import find_optimal_assignment
from orderloom.rfm.features import (
    FEATURES,
    FEATURE_KEY,
    FEATURE_SCHEMA,
    customer_features,
    in_snapshots,
    write_snapshots,
)
from orderloom.rfm.segmentation import (
    SEED,
    DEFAULT_SEGMENT_COUNT,
    Segmentation,
    train_segmentation,
)
from orderloom.settings import STORE_URL
from orderloom.sources.filesystem import Store
from orderloom.sources.sinks import (
    HISTORY_FOLDER,
    read_table,
    replace_matching,
    replace_table,
)
from orderloom.sources.tables import load_table, order_lines
from orderloom.sources.workspace import new_temp_path

_STORED_FILE_KEY = ["country", "filenm"]


@dataclass(frozen=True)
class MonthlyRun:
    """A pipeline run for one month. All output is written under ``folder``, which is shared across months.

    ``lines`` holds the order lines loaded before the first run. ``exports`` holds the delivered files
    (path, country, modified_at, content), and ``blobs`` and ``shops`` determine which of them to load.
    """

    month: date
    lines: DataFrame
    exports: DataFrame
    blobs: DataFrame
    shops: DataFrame
    folder: str
    training_months: int = 4
    max_drift: float = 0.15
    segments: int = DEFAULT_SEGMENT_COUNT
    seed: int = SEED
    store_url: str = STORE_URL

    def __post_init__(self) -> None:
        if self.month.day != 1:
            raise ValueError(f"a month is given by its first day, not {self.month}")

    def run(self) -> list[str]:
        """Run the steps not yet completed for this month and return their names."""
        model_settings = repr((self.max_drift, self.segments, self.seed))
        steps = [
            Step("admit_files", self.admit_files, self._monthly("admissions")),
            Step("load_lines", self.load_lines, self._path("order_lines")),
            Step("master_data", self.build_master_data, self._path("master_data")),
            Step(
                "features",
                self.build_features,
                self._path("features"),
                repr(self.training_months),
            ),
            Step("model", self.choose_model, self._monthly("models"), model_settings),
            Step("publish", self.publish, self._path("segments")),
        ]
        return run_steps(self._spark, steps, self._monthly("progress"))

    def published(self) -> DataFrame:
        """Read the customer features and segments published for this month."""
        schema = StructType.fromDDL(f"{FEATURE_SCHEMA}, segment int, trained_on date")
        return read_table(self._spark, self._path("segments"), schema).where(
            in_snapshots([self.month])
        )

    def admit_files(self) -> None:
        """Save the ``classify_files`` result for files modified before the start of the month.

        Only files that are in a raw folder or already loaded are considered. Other files are never
        loaded, so they must not count as originals during duplicate detection.
        """
        is_before_cutoff = F.col("modified_at") < timestamp_literal(
            datetime.combine(self.month, time())
        )
        file_url = to_storage_url(self.store_url)
        lines = self.lines.unionByName(self._loaded_lines())
        raw_files = get_shop_files(
            self.blobs.where(is_before_cutoff), self.shops
        ).select("country", file_url.alias("filenm"))
        eligible_keys = raw_files.unionByName(
            lines.select(*_STORED_FILE_KEY)
        ).distinct()
        exports = self.exports.where(is_before_cutoff)
        files = exports.select(
            *FILE_KEY,
            "modified_at",
            F.octet_length("content").cast("bigint").alias("size_bytes"),
        )
        files = files.withColumn("filenm", file_url).join(
            eligible_keys, _STORED_FILE_KEY, "left_semi"
        )
        files = files.join(summarize_contents(exports), FILE_KEY)
        replace_table(
            classify_files(files, self.shops, lines, self._ledger(), self.store_url),
            self._monthly("admissions"),
        )

    def load_lines(self) -> None:
        """Load pending files, replacing their existing order lines, and quarantine records with no order number."""
        classified_files = read_table(self._spark, self._monthly("admissions"))
        pending_files = classified_files.where("is_due")
        lines = parse_pending_files(
            self.exports, pending_files, self._monthly("quarantine")
        )
        replace_matching(
            pending_files.select(*_STORED_FILE_KEY), lines, self._path("order_lines")
        )
        # If a corrected file is on hold, its existing rows and ledger entry are preserved.
        ledger = finalize_outcomes(pending_files).unionByName(
            self._ledger().join(pending_files, FILE_KEY, "left_anti")
        )
        replace_table(ledger, self._path("files"))

    def build_master_data(self) -> None:
        """Rebuild the master data from existing and newly loaded order lines."""
        write_master_data(self._all_lines(), self._path("master_data"))

    def build_features(self) -> None:
        """Recompute features for all training months, since late-arriving rows also affect earlier snapshots."""
        features = customer_features(self._all_lines(), self._snapshots)
        write_snapshots(features, self._path("features"), self._snapshots)

    def choose_model(self) -> None:
        """Reuse the latest model if it is still valid; otherwise retrain, preserving segment labels where possible."""
        features = self._features()
        previous_model = self._latest_model()
        if previous_model and self._still_fits(previous_model, features):
            model = previous_model
        else:
            model = train_segmentation(
                features, self._snapshots, self.segments, self.seed
            )
            if previous_model and len(previous_model.centers) == len(model.centers):
                model = _align_segment_labels(
                    previous_model, model, features.where(in_snapshots([self.month]))
                )
        model.save(self._spark, self._monthly("models"))

    def publish(self) -> None:
        """Write this month's segment assignments, leaving other months' partitions unchanged."""
        model = Segmentation.load(self._spark, self._monthly("models"))
        customers = self._features().where(in_snapshots([self.month]))
        trained_on = F.lit(max(model.train_dates)).alias("trained_on")
        segments = model.assign(customers).select(
            *FEATURE_KEY, *FEATURES, "segment", trained_on
        )
        write_snapshots(segments, self._path("segments"), [self.month])

    @property
    def _spark(self) -> SparkSession:
        return self.lines.sparkSession

    @property
    def _snapshots(self) -> list[date]:
        end_index = self.month.year * 12 + self.month.month - 1
        return [
            date(index // 12, index % 12 + 1, 1)
            for index in range(end_index - self.training_months + 1, end_index + 1)
        ]

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _monthly(self, name: str) -> str:
        return f"{self.folder}/{name}/{self.month}"

    def _ledger(self) -> DataFrame:
        return read_ledger(self._spark, self._path("files"))

    def _loaded_lines(self) -> DataFrame:
        return read_table(self._spark, self._path("order_lines"), self.lines.schema)

    def _all_lines(self) -> DataFrame:
        loaded_files = self._ledger().where(IS_LOADED).select(*_STORED_FILE_KEY)
        retained_lines = skew_safe_join(
            self.lines, loaded_files, _STORED_FILE_KEY, ["increment_id"], "left_anti"
        )
        return retained_lines.unionByName(self._loaded_lines())

    def _features(self) -> DataFrame:
        return read_table(
            self._spark, self._path("features"), StructType.fromDDL(FEATURE_SCHEMA)
        )

    def _latest_model(self) -> Segmentation | None:
        folder = self._path("models")
        months = [
            name
            for name in Store(self._spark, folder).children(folder)
            if name != HISTORY_FOLDER
        ]
        previous_months = [month for month in months if month < str(self.month)]
        return (
            Segmentation.load(self._spark, f"{folder}/{previous_months[-1]}")
            if previous_months
            else None
        )

    def _still_fits(self, model: Segmentation, features: DataFrame) -> bool:
        """Return False if the segment count has changed, a shop is unknown to the model, or a feature has drifted."""
        new_shops = features.where(in_snapshots([self.month])).where(
            f"NOT {model.scaling.known_sql()}"
        )
        drifted = compute_feature_drift(
            features, model.train_dates, [self.month]
        ).where(F.col("distance") > self.max_drift)
        return (
            len(model.centers) == self.segments
            and new_shops.isEmpty()
            and drifted.isEmpty()
        )


def _align_segment_labels(
    previous_model: Segmentation, model: Segmentation, customers: DataFrame
) -> Segmentation:
    """Return ``model`` with its segments relabeled to maximize customer overlap with ``previous_model``."""
    previous_assignments = previous_model.assign(customers).selectExpr(
        *customers.columns, "segment AS previous"
    )
    counts = (
        model.assign(previous_assignments)
        .groupBy("previous", "segment")
        .count()
        .collect()
    )
    overlap_matrix = [[0] * len(model.centers) for _ in previous_model.centers]
    for previous_segment, segment, count in counts:
        overlap_matrix[previous_segment][segment] = count
    return replace(
        model,
        centers=[
            model.centers[segment]
            for segment in find_optimal_assignment(overlap_matrix)
        ],
    )


def rfm_monthly_run(
    spark: SparkSession,
    data_dir: str,
    month: date | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Run or resume a month: load new files, rebuild master data and features, retrain if needed, and publish."""
    month = month or utc_now().date().replace(day=1)
    inputs = [
        load_table(spark, data_dir, name)
        for name in ("export_files", "blob_listing", "shops")
    ]
    monthly_run = MonthlyRun(
        month,
        order_lines(spark, data_dir),
        *inputs,
        folder or new_temp_path(spark, "monthly"),
    )
    monthly_run.run()
    return monthly_run.published()
