"""Command-line interface for the corpus jobs. Cluster, memory and credentials come from the Spark configuration."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.cli import command_session
from orderloom.llm import queries
from orderloom.sources.sinks import log_row_count, replace_table, require_disjoint_paths

JOBS = (
    queries.document_languages,
    queries.document_quality,
    queries.document_licenses,
    queries.document_duplicates,
    queries.documents_without_repeats,
    queries.embedding_duplicates,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.document_shards,
    queries.token_digests,
)


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable[[SparkSession, str], DataFrame]] = JOBS,
) -> None:
    """Run one of ``jobs`` on a data directory and overwrite the target with its result."""
    parser = ArgumentParser(
        description="Prepare text and embeddings for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("data_dir", help="folder that holds the input tables")
        job_parser.add_argument(
            "--target", required=True, help="Parquet folder to write"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    with command_session() as spark:
        require_disjoint_paths(spark, args.target, [args.data_dir])
        log_row_count(
            replace_table(args.job(spark, args.data_dir), args.target), args.target
        )
