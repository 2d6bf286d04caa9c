"""Select which incoming export files to load and parse them into order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.delimited import extract_column_names, has_records
from orderloom.functions.paths import to_storage_url
from orderloom.functions.values import is_non_empty
from orderloom.operators.joins import with_group_aggregates
from orderloom.operators.realign import realign_fields
from orderloom.plans.ingest import unknown_columns
from orderloom.plans.order_lines import parse_order_lines
from orderloom.schema import EXPORT_COLUMNS, ORDER_LINE_TYPES, REQUIRED_EXPORT_COLUMNS
from orderloom.sources.exports import (
    field_positions,
    extract_field_values,
    parse_records,
)
from orderloom.sources.sinks import read_table, replace_matching
from orderloom.sources.workspace import materialize, materialize_partitioned

FILE_KEY = ["country", "path"]
CONTENT_COLUMNS = ("digest", "names", "has_records")
IS_LOADED = "outcome IN ('loaded', 'reloaded')"

# The ledger tracks every file ever seen, so unchanged files don't have to be read again.
LEDGER_SCHEMA = """country string, path string, filenm string, modified_at timestamp_ntz, size_bytes bigint,
                   digest string, names array<string>, has_records boolean, outcome string,
                   unknown_columns array<string>, original_path string, is_due boolean"""


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the file outcomes recorded by previous runs. The ledger is empty on the first run."""
    return read_table(spark, path, StructType.fromDDL(LEDGER_SCHEMA))


def summarize_contents(contents: DataFrame) -> DataFrame:
    """Compute ``CONTENT_COLUMNS`` for each file. A large file's digest is a hash of its ordered chunk digests."""
    offset = (
        F.col("records_before") if "records_before" in contents.columns else F.lit(0)
    )
    chunk = F.struct(offset.alias("order"), F.sha2("content", 256).alias("digest"))
    chunks = contents.select(
        *FILE_KEY,
        chunk.alias("piece"),
        extract_column_names().alias("names"),
        has_records().alias("filled"),
    )
    return chunks.groupBy(*FILE_KEY).agg(
        F.sha2(
            F.array_join(F.sort_array(F.collect_list("piece"))["digest"], ""), 256
        ).alias("digest"),
        F.first("names").alias("names"),
        F.bool_or("filled").alias("has_records"),
    )


def classify_files(
    files: DataFrame,
    shops: DataFrame,
    order_lines: DataFrame,
    ledger: DataFrame,
    store_url: str,
) -> DataFrame:
    """Return a ledger row with the load outcome for each file.

    ``files`` must include the modification time, size and ``CONTENT_COLUMNS``. A file is 'held' if its
    header has a column that its shop doesn't expect. Otherwise it is 'reloaded' if ``order_lines``
    already references it, 'skipped' if it duplicates an earlier file in ``files``, or else 'loaded'.
    Accepted files are marked ``is_due`` until their rows are written. If ``ledger`` has already
    accepted a file with the same digest, that outcome is preserved.
    """
    files = materialize(files.withColumn("filenm", to_storage_url(store_url)), "files")
    earliest_file_agg = {"original": (F.min, F.struct("modified_at", "path"))}
    stored_files = (
        order_lines.select("country", "filenm")
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    accepted = ledger.where(IS_LOADED).selectExpr(
        *FILE_KEY, "digest", "outcome AS earlier_outcome", "is_due AS was_due"
    )
    outcome = """CASE WHEN earlier_outcome IS NOT NULL THEN earlier_outcome
                      WHEN size(unknown_columns) > 0 THEN 'held'
                      WHEN is_stored THEN 'reloaded'
                      WHEN original_path IS NOT NULL THEN 'skipped' ELSE 'loaded' END"""
    return (
        with_group_aggregates(
            files, ["digest", "country"], ["path"], earliest_file_agg, files.count()
        )
        .join(shops.select("country", "export_columns"), "country", "left")
        .join(stored_files, ["country", "filenm"], "left")
        .join(accepted, [*FILE_KEY, "digest"], "left")
        .withColumn("unknown_columns", unknown_columns(F.col("names")))
        .withColumn(
            "original_path",
            F.expr("if(has_records, nullif(original.path, path), NULL)"),
        )
        .withColumn("outcome", F.expr(outcome))
        .withColumn("is_due", F.expr(f"coalesce(was_due, {IS_LOADED})"))
        .select(*ledger.columns)
    )


def finalize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Clear the ``is_due`` flag once the pending files have been loaded."""
    return outcomes.withColumn("is_due", F.lit(False))


def parse_pending_files(
    contents: DataFrame, pending: DataFrame, quarantine_path: str, by_shop: bool = False
) -> DataFrame:
    """Parse the ``pending`` files into realigned, typed order lines.

    Records without an order number are written to ``quarantine_path``, replacing any from the same files.
    With ``by_shop``, records are partitioned by ``country`` so that filters on it can prune partitions.
    """
    pending_contents = contents.join(pending.select(*FILE_KEY, "filenm"), FILE_KEY)
    positions = field_positions(EXPORT_COLUMNS, REQUIRED_EXPORT_COLUMNS)
    aligned = realign_fields(
        parse_records(pending_contents, positions, "country", "filenm", balance=True)
    )
    # Order lines don't include notes, addresses or other long text, so keep those only for quarantined records.
    unused_columns = [
        name for name in EXPORT_COLUMNS if name not in (*ORDER_LINE_TYPES, "items")
    ]
    quarantine_columns = {
        name: F.when(~is_non_empty("increment_id"), F.col(name))
        for name in unused_columns
    }
    records = extract_field_values(
        aligned, EXPORT_COLUMNS, "country", "filenm"
    ).withColumns(quarantine_columns)
    records = (
        materialize_partitioned(records, "country", "records")
        if by_shop
        else materialize(records, "records")
    )
    replace_matching(
        pending.select("country", "filenm"),
        records.where(~is_non_empty("increment_id")),
        quarantine_path,
    )
    return parse_order_lines(records.where(is_non_empty("increment_id")))
