"""Distributed file-level table copy, which is much cheaper than decoding and re-encoding rows."""

import shutil
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderloom.sources.filesystem import Store, qualified
from orderloom.sources.sinks import (
    is_plain_parquet,
    read_table,
    replace_table,
    replacing,
)
from orderloom.sources.stores import create_resolver

_BLOCK_BYTES = 1 << 20


def copy_table(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite ``target`` with an unpartitioned copy of ``source``.

    Falls back to rewriting the rows if the source is not plain, unpartitioned Parquet, or if either
    path is accessible only through Spark.
    """
    source_df = read_table(spark, source)
    resolve = create_resolver(spark)
    is_flat_parquet = is_plain_parquet(spark, source) and Store(
        spark, source
    ).is_unpartitioned(source)
    if not (
        is_flat_parquet
        and _is_reachable(spark, source)
        and _is_reachable(spark, target)
    ):
        replace_table(source_df, target)
        return

    # Reuse Spark's existing file listing. Its URLs are percent-encoded.
    urls = sorted(source_df.inputFiles())
    files = spark.range(1, numPartitions=1).select(
        F.posexplode(F.split(F.lit(" ".join(urls)), " "))
    )
    files = files.selectExpr(
        "pos AS number", "url_decode(replace(col, '+', '%2B')) AS uri"
    )
    with replacing(spark, target) as staging_path:
        Store(spark, staging_path).make_folder(staging_path)

        def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file_index, uri in zip(*batch.to_pydict().values()):
                    (src_fs, src_path), (dst_fs, dst_path) = resolve(uri), resolve(
                        f"{staging_path}/part-{file_index:05}.parquet"
                    )
                    with src_fs.open_input_file(
                        src_path
                    ) as src_file, dst_fs.open_output_stream(dst_path) as dst_file:
                        shutil.copyfileobj(src_file, dst_file, _BLOCK_BYTES)
                yield batch.select(["number"])

        repartitioned_files = files.repartition(
            min(len(urls), spark.sparkContext.defaultParallelism)
        )
        repartitioned_files.mapInArrow(copy_files, "number int").write.format(
            "noop"
        ).mode("append").save()


def _is_reachable(spark: SparkSession, path: str) -> bool:
    try:
        create_resolver(spark)(qualified(spark, path))
    except OSError:
        return False
    return True
