"""Full and incremental loads of export files into Parquet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.delimited import extract_column_names
from orderloom.functions.paths import relative_to
from orderloom.functions.values import empty_to_null
from orderloom.operators.bounded import collect_at_most
from orderloom.operators.realign import realign_fields
from orderloom.plans.master_data import write_master_data
from orderloom.schema import EXPORT_COLUMNS, REQUIRED_EXPORT_COLUMNS
from orderloom.settings import STORE_URL
from orderloom.sources.exports import (
    deduplicate_names,
    fetch_records,
    fetch_texts,
    field_positions,
    find_exports,
    parse_records,
    resolve_output_columns,
    to_export_columns,
)
from orderloom.sources.fetching import fetch_headers
from orderloom.sources.filesystem import as_path_list
from orderloom.sources.sinks import (
    append_rows,
    read_table,
    replace_table,
    require_disjoint_paths,
    table_exists,
)
from orderloom.sources.workspace import materialize

_MAX_CONFIGURED_COLUMNS = 2000


def read_export_records(
    files: DataFrame,
    required: Sequence[str] = REQUIRED_EXPORT_COLUMNS,
    keep: Sequence[str] = (),
    repair: bool = False,
) -> DataFrame:
    """Read the records of the listed files, merging their schemas by column name.

    Listing columns named in ``keep`` are passed through to the records. With ``repair``, records
    with extra fields are realigned instead of truncated. Only the header lines are read twice.
    """
    columns = [
        name
        for name in resolve_output_columns(fetch_headers(files), required)
        if name not in keep
    ]
    records = parse_records(
        fetch_texts(files), field_positions(columns, required), *keep, balance=True
    )
    return to_export_columns(
        realign_fields(records) if repair else records, columns, *keep
    )


def ingest_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    target: str,
    required: Sequence[str] = REQUIRED_EXPORT_COLUMNS,
    root: str | None = None,
    repair: bool = False,
) -> DataFrame:
    """Overwrite ``target`` with the records of the given files and folders and return the stored table.

    ``filenm`` is each file's path relative to ``root``, or its full URI if no root is given.
    """
    require_disjoint_paths(spark, target, as_path_list(paths))
    return replace_table(
        read_export_records(find_exports(spark, paths, root), required, repair=repair),
        target,
    )


def ingest_to_master_data(
    spark: SparkSession,
    landing_dir: str,
    file_countries: DataFrame,
    records_target: str,
    master_target: str,
) -> DataFrame:
    """Ingest a landing folder, then build and return the stored master data.

    ``file_countries`` maps each relative ``path`` to its ``country``; an unmapped file raises an error.
    Records are stored as strings under ``records_target``, partitioned by country, and the master
    data is built from them. Both targets are overwritten, so an interrupted run is safe to retry.
    """
    require_disjoint_paths(spark, records_target, [landing_dir, master_target])
    require_disjoint_paths(spark, master_target, [landing_dir])
    unknown_shop_error = F.raise_error(
        F.concat(F.lit("no shop is known for the file "), "path")
    )
    files = find_exports(spark, landing_dir, root=landing_dir).join(
        file_countries.select("path", "country").distinct(), "path", "left"
    )
    files = materialize(
        files.withColumn("country", F.coalesce("country", unknown_shop_error)), "files"
    )
    stored_records = replace_table(
        read_export_records(files, keep=["country"]), records_target, ["country"]
    )
    return write_master_data(stored_records, master_target)


def unknown_columns(names: Column) -> Column:
    """Return the header ``names`` not in ``export_columns``, ignoring case; all of them for an unconfigured shop."""
    return F.sort_array(
        F.array_except(
            names, F.coalesce(F.transform("export_columns", F.lower), F.array())
        )
    )


def configured_columns(shops: DataFrame) -> list[str]:
    """Return the standard export columns, followed by any others configured for a shop."""
    names = shops.select(F.explode("export_columns").alias("name")).distinct()
    name_rows = collect_at_most(
        names, _MAX_CONFIGURED_COLUMNS, "export columns in the shop settings"
    )
    return deduplicate_names([*EXPORT_COLUMNS, *sorted(row.name for row in name_rows)])


def load_new_files(
    files: DataFrame,
    shops: DataFrame,
    lines: DataFrame,
    target: str,
    held_target: str,
    store_url: str = STORE_URL,
) -> DataFrame:
    """Append the records of files not yet loaded and return the outcome of every file.

    ``files`` is a listing (see ``list_files``) with each file's ``country``. A file already referenced
    by ``lines`` has the outcome 'stored' and is not opened. A file whose header has a column not
    configured for its shop is 'held' and recorded in ``held_target``, which always lists the files
    currently on hold. All others are 'loaded'.

    Loaded files are tracked in the target itself and each append is atomic, so the job can be
    interrupted and retried at any point.
    """
    listed_files = files.select("uri", "path", "country", "size_bytes")
    previous_outcomes = materialize(
        listed_files.join(
            _get_previous_outcomes(lines, target, store_url), "path", "left"
        ),
        "files",
    )

    checked_files = materialize(
        _check_headers(previous_outcomes.where("outcome IS NULL"), shops),
        "checked-files",
    )
    replace_table(
        checked_files.where("outcome = 'held'").select(
            "path", "country", "unknown_columns"
        ),
        held_target,
    )

    accepted_files = checked_files.where("outcome = 'loaded'").select(
        "uri", "path", "size_bytes", "export_columns"
    )
    columns = configured_columns(shops)
    records = fetch_records(
        accepted_files, field_positions(columns, F.col("export_columns"))
    )
    append_rows(to_export_columns(records, columns), target)

    outcomes = previous_outcomes.where("outcome IS NOT NULL").unionByName(
        checked_files, allowMissingColumns=True
    )
    return _with_stored_counts(
        outcomes.select("path", "country", "outcome"),
        read_table(files.sparkSession, target),
    )


def _get_previous_outcomes(lines: DataFrame, target: str, store_url: str) -> DataFrame:
    """Return the ``path`` and ``outcome`` of each file 'stored' in the order lines or 'loaded' by an earlier run."""
    spark = lines.sparkSession
    filenm = F.col("filenm")
    stored_files = lines.select("filenm").distinct().where(filenm.startswith(store_url))
    known_files = stored_files.select(
        relative_to(filenm, store_url).alias("path"), F.lit(True).alias("in_lines")
    )
    if table_exists(spark, target):
        known_files = known_files.unionByName(
            read_table(spark, target).selectExpr("filenm AS path", "false AS in_lines")
        )
    return known_files.groupBy("path").agg(
        F.expr("if(bool_or(in_lines), 'stored', 'loaded') AS outcome")
    )


def _check_headers(files: DataFrame, shops: DataFrame) -> DataFrame:
    return (
        fetch_headers(files)
        .join(shops.select("country", "export_columns"), "country", "left")
        .withColumn("unknown_columns", unknown_columns(extract_column_names()))
        .withColumn(
            "outcome", F.when(F.size("unknown_columns") > 0, "held").otherwise("loaded")
        )
        .drop("content")
    )


def _with_stored_counts(outcomes: DataFrame, stored_records: DataFrame) -> DataFrame:
    counts = stored_records.groupBy(F.col("filenm").alias("path")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(empty_to_null("increment_id")).alias("n_orders"),
    )
    return outcomes.join(counts, "path", "left").fillna(0, ["n_rows", "n_orders"])
