"""Daily incremental load from the landing folders into the shop tables and the master data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.columns import union_with_tag, union_by_name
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
from orderloom.schema import ORDER_LINE_TYPES, to_ddl
from orderloom.session import map_concurrently
from orderloom.settings import STORE_URL
from orderloom.sources.exports import fetch_texts
from orderloom.sources.listing import list_files
from orderloom.sources.sinks import (
    read_table,
    read_table_with_file_names,
    replace_matching,
    replace_table,
    require_disjoint_paths,
)
from orderloom.sources.workspace import Materializer, scratch

_VERSION_KEY = [*FILE_KEY, "modified_at", "size_bytes"]


@dataclass(frozen=True)
class DailyLoad:
    """Daily load job, configured with each country's landing folder and table, plus the output paths.

    Under ``log``, the ``files`` table records each file's outcome (see ``classify_files``), and
    ``quarantine`` holds records without an order number. A stored row identifies its source file by
    ``store_url`` plus the file's path relative to ``root``, which defaults to its landing folder.

    Each table write is atomic, and a file is marked done only after all tables are written. Loading
    a file replaces its rows, so an interrupted run is safe to retry.
    """

    landings: Mapping[str, str]
    tables: Mapping[str, str]
    master_target: str
    log: str
    root: str | None = None
    store_url: str = STORE_URL

    def run(self, shops: DataFrame) -> DataFrame:
        """Load new or corrected files, then rebuild and return the stored master data, with ``n_item_rows``."""
        spark = shops.sparkSession
        if countries_without_table := sorted(set(self.landings) - set(self.tables)):
            raise ValueError(f"no table for the files of {countries_without_table}")
        targets = [self.master_target, self.log, *self.tables.values()]
        for index, target in enumerate(targets):
            require_disjoint_paths(
                spark, target, [*self.landings.values(), *targets[:index]]
            )
        with scratch(spark) as materialize_temp:
            self._load(shops, materialize_temp)
        return write_master_data(
            self._lines(spark), self.master_target, count_items=True
        )

    def _load(self, shops: DataFrame, materialize_temp: Materializer) -> None:
        spark = shops.sparkSession
        listings = map_concurrently(
            spark,
            lambda folder: list_files(spark, folder, self.root),
            self.landings.values(),
        )
        listed_files = union_with_tag(dict(zip(self.landings, listings)))
        ledger = read_ledger(spark, f"{self.log}/files")

        known_versions = (
            ledger.select(*_VERSION_KEY)
            .distinct()
            .withColumn("is_changed", F.lit(False))
        )
        listed_files = materialize_temp(
            listed_files.join(known_versions, _VERSION_KEY, "left").fillna(
                {"is_changed": True}
            )
        )
        changed_files = listed_files.where("is_changed")
        file_contents = materialize_temp(fetch_texts(changed_files))
        unchanged_files = ledger.join(listed_files, _VERSION_KEY, "left_semi")
        # Retain loaded files that were removed from the landing folder so their duplicates are still detected.
        removed_files = ledger.where(f"{IS_LOADED} AND NOT is_due").join(
            listed_files, FILE_KEY, "left_anti"
        )
        files = changed_files.select(*_VERSION_KEY).join(
            summarize_contents(file_contents), FILE_KEY, "left"
        )
        files = files.unionByName(
            unchanged_files.unionByName(removed_files).select(*files.columns)
        )
        stored_files = materialize_temp(self._stored_files(spark))
        outcomes = replace_table(
            classify_files(files, shops, stored_files, ledger, self.store_url),
            f"{self.log}/files",
        )

        pending_files = outcomes.where("is_due")
        if affected_files := _find_affected_files_by_country(
            pending_files, stored_files
        ):
            # An unchanged file can be pending after an interrupted run, or once its shop accepts the columns it was held for.
            retry_files = materialize_temp(
                listed_files.where("NOT is_changed").join(
                    pending_files, FILE_KEY, "left_semi"
                )
            )
            file_contents = (
                file_contents
                if retry_files.isEmpty()
                else union_by_name([file_contents, fetch_texts(retry_files)])
            )
            self._store(
                pending_files,
                parse_pending_files(
                    file_contents, pending_files, f"{self.log}/quarantine", by_shop=True
                ),
                affected_files,
            )
            replace_table(finalize_outcomes(outcomes), f"{self.log}/files")

    def _store(
        self,
        pending_files: DataFrame,
        lines: DataFrame,
        affected_files: Mapping[str, list[str]],
    ) -> None:
        def write_country(country: str) -> None:
            matches_country = F.col("country") == country
            files = pending_files.where(matches_country).select("filenm")
            rows = lines.where(matches_country).drop("country")
            replace_matching(files, rows, self.tables[country], affected_files[country])

        map_concurrently(pending_files.sparkSession, write_country, affected_files)

    def _stored_files(self, spark: SparkSession) -> DataFrame:
        """Return each source ``filenm`` in the shop tables, with every ``data_file`` that contains its rows."""
        schema = StructType.fromDDL("filenm string")
        tables = {
            country: read_table_with_file_names(spark, path, schema)
            for country, path in self.tables.items()
        }
        return union_with_tag(tables).distinct()

    def _lines(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromDDL(to_ddl(ORDER_LINE_TYPES))
        return union_with_tag(
            {
                country: read_table(spark, path, schema)
                for country, path in self.tables.items()
            }
        )


def _find_affected_files_by_country(
    pending_files: DataFrame, stored_files: DataFrame
) -> dict[str, list[str]]:
    """Map each country with pending files to the data files containing their previously loaded rows."""
    joined = pending_files.join(stored_files, ["country", "filenm"], "left")
    # Safe to collect: at most one name per data file, and Spark has already listed them all.
    return dict(joined.groupBy("country").agg(F.collect_set("data_file")).collect())
