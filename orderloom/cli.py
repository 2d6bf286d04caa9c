"""The command line. Cluster, memory and storage credentials come from Spark's own configuration."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderloom.audits.deliveries import get_shop_files
from orderloom.audits.freshness import check_store_freshness
from orderloom.audits.storage import build_inventory
from orderloom.catalog import JOBS
from orderloom.plans.daily_load import DailyLoad
from orderloom.plans.erasure import erase_expired_pii
from orderloom.plans.ingest import ingest_files, load_new_files
from orderloom.plans.master_data import build_master_data, refresh_countries
from orderloom.plans.order_lines import load_records
from orderloom.plans.sql_jobs import EtlJob, TransformLoadJob
from orderloom.schema import REQUIRED_EXPORT_COLUMNS
from orderloom.settings import STORE_URL
from orderloom.sources.listing import list_files
from orderloom.sources.sinks import read_table, replace_table, require_disjoint_paths
from orderloom.sources.tables import create_literal_df, load_table, order_lines
from orderloom.sources.workspace import clear_workspace
from orderloom.streaming import item_rows
from orderloom.streaming.landing import start_file_ingest
from orderloom.streaming.runner import StreamSettings
from orderloom.streaming.tables import BatchTable, stream_order_lines

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# For each table that follows the item rows, how its stream is started and how it is opened.
_STREAMING_TABLES = {
    "headers": (item_rows.start_order_headers, item_rows.header_table),
    "daily-orders": (item_rows.start_daily_orders, item_rows.daily_table),
    "customer-totals": (item_rows.start_customer_totals, item_rows.customer_table),
}

# How the command line spells each type of parameter that the jobs in the catalog have.
_OPTION_TYPES = {
    str: {},
    str
    | None: {
        "metavar": "PATH",
        "help": "where to store the output; by default scratch space, cleared at the end",
    },
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    date
    | None: {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "by default it follows today's date",
    },
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    datetime
    | None: {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "default: the present time in UTC",
    },
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "DATE", "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and preview its result."""
    arguments = _build_parser().parse_args(argv)
    with command_session() as spark:
        result = arguments.command(spark, arguments)
        if result is not None and arguments.preview:
            result.show(arguments.preview)


@contextmanager
def command_session() -> Iterator[SparkSession]:
    """The caller's session if there is one, else a new one whose scratch space is cleared after the block."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    callers_session = SparkSession.getActiveSession()
    spark = (
        callers_session
        or SparkSession.builder.appName("orderloom")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    yield spark
    if not callers_session:
        clear_workspace(spark)


def _ingest(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Merge export files into one Parquet table."""
    return ingest_files(
        spark,
        arguments.paths,
        arguments.target,
        arguments.required,
        arguments.root,
        arguments.repair,
    )


def _load_new(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Append the files in the shops' raw folders that are not stored yet."""
    shops = load_table(spark, arguments.data_dir, "shops")
    lines = order_lines(spark, arguments.data_dir)
    files = get_shop_files(list_files(spark, arguments.landing), shops).dropDuplicates(
        ["path"]
    )
    return load_new_files(files, shops, lines, arguments.target, arguments.held)


def _daily_load(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Bring the shops' tables up to date from their landing folders and rebuild the master data."""
    folders = (
        dict(arguments.landing),
        dict(arguments.tables),
        arguments.target,
        arguments.log,
    )
    return DailyLoad(*folders, arguments.root, arguments.store_url).run(
        read_table(spark, arguments.shops)
    )


def _load_staged(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Append a table of staged text records to the shops' tables as item rows."""
    return load_records(
        read_table(spark, arguments.records),
        dict(arguments.tables),
        arguments.quarantine,
    )


def _erase(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Erase long inactive customers from the shops' tables and rebuild the master data."""
    erasure = erase_expired_pii(
        spark, dict(arguments.tables), arguments.target, arguments.cutoff
    )
    for folder in erasure.leftovers:
        print(f"delete this earlier version to complete the erasure: {folder}")
    return erasure.report.groupBy("country").sum("n_rows", "n_erased")


def _inventory(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Store a listing of all files below some folders and sum it up."""
    return build_inventory(spark, arguments.folders, arguments.target, arguments.root)


def _stale(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Tell whether files are missing or older than allowed."""
    checks = [(path, arguments.max_age_hours) for path in arguments.paths]
    return check_store_freshness(
        create_literal_df(spark, checks, "path string, max_age_hours double"),
        arguments.store,
    )


def _master_data(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Build the order master data, or rebuild some of its countries."""
    sources = dict(arguments.sources)
    if arguments.only:
        return refresh_countries(spark, sources, arguments.target, arguments.only)
    return build_master_data(spark, sources, arguments.target)


def _sql(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Replace a Parquet folder with the result of a SQL file."""
    sql = arguments.file.read_text(encoding="utf-8")
    if arguments.source:
        return EtlJob(arguments.source, sql, arguments.target).run(spark)
    return TransformLoadJob(sql, arguments.target).run(spark)


def _watch(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Stream the export files that arrive in a landing folder into a table."""
    table = BatchTable(spark, arguments.target)
    settings = StreamSettings(arguments.checkpoint, arguments.every)
    start_file_ingest(arguments.landing, table, settings).awaitTermination()
    return table.read() if table.batches() else None


def _follow(spark: SparkSession, arguments: Namespace) -> DataFrame | None:
    """Keep a table current while item rows arrive in the shops' folders."""
    start, open_table = _STREAMING_TABLES[arguments.table]
    table = open_table(spark, arguments.target)
    settings = StreamSettings(arguments.checkpoint, arguments.every)
    start(
        stream_order_lines(spark, dict(arguments.sources)), arguments.target, settings
    ).awaitTermination()
    return table.read() if table.batches() else None


def _run(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a table job, audit, report or segmentation over a data folder."""
    if arguments.save:
        require_disjoint_paths(spark, arguments.save, [arguments.data_dir])
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.job)
    }
    result = arguments.job(spark, arguments.data_dir, **options)
    return replace_table(result, arguments.save) if arguments.save else result


def _show(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Count and preview a stored table."""
    table = read_table(spark, arguments.path)
    print(f"{table.count()} rows")
    return table


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderloom", description="Order analytics on Spark.")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, command: Command, writes: bool = True) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        _add_common_options(subparser, command)
        if writes:
            subparser.add_argument(
                "--target", required=True, help="Parquet folder to write"
            )
        return subparser

    ingest = add("ingest", _ingest)
    ingest.add_argument(
        "paths", nargs="+", help="export files, or folders holding them"
    )
    ingest.add_argument("--root", help="folder to which stored file names are relative")
    ingest.add_argument(
        "--required",
        nargs="*",
        default=REQUIRED_EXPORT_COLUMNS,
        help="columns to pad with ''",
    )
    ingest.add_argument(
        "--repair", action="store_true", help="realign records with surplus fields"
    )

    load_new = add("load-new", _load_new)
    load_new.add_argument(
        "landing", help="folder to which the shops' raw prefixes are relative"
    )
    load_new.add_argument(
        "data_dir", help="folder with the shop settings and the orders tables"
    )
    load_new.add_argument(
        "--held", required=True, help="table that lists the files with unknown columns"
    )

    daily = add("daily-load", _daily_load)
    staged = add("load-staged", _load_staged, writes=False)
    erase = add("erase", _erase)
    for command in (daily, staged, erase):
        command.add_argument(
            "tables", nargs="+", type=_country_and_path, metavar="COUNTRY=TABLE"
        )
    daily.add_argument(
        "--landing",
        required=True,
        nargs="+",
        type=_country_and_path,
        metavar="COUNTRY=FOLDER",
    )
    daily.add_argument(
        "--shops", required=True, help="table with each shop's expected columns"
    )
    daily.add_argument(
        "--log",
        required=True,
        help="folder for the verdict on each file and the quarantine",
    )
    daily.add_argument(
        "--root",
        help="folder to which stored file names are relative; default: the landing folder",
    )
    daily.add_argument(
        "--store-url", default=STORE_URL, help="what stored file names begin with"
    )
    staged.add_argument(
        "--records",
        required=True,
        help="table of text records with their country and source file",
    )
    staged.add_argument(
        "--quarantine", required=True, help="table for the records that can't be loaded"
    )
    erase.add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="keep those active since then",
    )

    inventory = add("inventory", _inventory)
    inventory.add_argument("folders", nargs="+")
    inventory.add_argument(
        "--root", help="folder to which the listed paths are relative"
    )

    stale = add("stale", _stale, writes=False)
    stale.add_argument("store", help="folder to which the paths are relative")
    stale.add_argument("paths", nargs="+")
    stale.add_argument("--max-age-hours", type=float, default=24.0)

    master = add("master-data", _master_data)
    master.add_argument(
        "sources", nargs="+", type=_country_and_path, metavar="COUNTRY=PATH"
    )
    master.add_argument(
        "--only", nargs="+", metavar="COUNTRY", help="rebuild these and keep the others"
    )

    sql = add("sql", _sql)
    sql.add_argument("file", type=Path)
    sql.add_argument("--source", help="Parquet table that the SQL names as {source}")

    watch = add("watch", _watch)
    follow = add("follow", _follow)
    watch.add_argument("landing")
    follow.add_argument("table", choices=_STREAMING_TABLES)
    follow.add_argument(
        "sources", nargs="+", type=_country_and_path, metavar="COUNTRY=FOLDER"
    )
    for stream in (watch, follow):
        stream.add_argument(
            "--checkpoint", required=True, help="folder for the stream's progress"
        )
        stream.add_argument(
            "--every", help="keep running, such as '5 minutes'; else end once caught up"
        )

    jobs = commands.add_parser("run", help=_run.__doc__).add_subparsers(
        required=True, metavar="JOB"
    )
    for job in JOBS:
        _add_job_options(
            jobs.add_parser(job.__name__, help=job.__doc__, description=job.__doc__),
            job,
        )

    add("show", _show, writes=False).add_argument("path")
    return parser


def _add_common_options(parser: ArgumentParser, command: Command) -> None:
    parser.add_argument(
        "--preview",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print, 0 for none",
    )
    parser.set_defaults(command=command)


def _add_job_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    _add_common_options(parser, _run)
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="folder that holds the input tables")
    parser.add_argument(
        "--save", metavar="PATH", help="store the returned rows as a Parquet table"
    )
    for option in _get_job_options(job):
        values = (
            option.default if isinstance(option.default, tuple) else [option.default]
        )
        flag = "--" + option.name.replace("_", "-")
        usual = f"default: {' '.join(map(str, values))}"
        parser.add_argument(
            flag,
            **{
                "default": option.default,
                "help": usual,
                **_OPTION_TYPES[option.annotation],
            },
        )


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """A job's parameters after the session and the data folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def _country_and_path(text: str) -> tuple[str, str]:
    country, _, path = text.partition("=")
    if not country or not path:
        raise ArgumentTypeError(f"expected COUNTRY=PATH, not {text}")
    return country, path
