"""Tests for table copying and order line parsing, using synthetic data."""

from pathlib import Path

from orderloom.plans.order_lines import parse_order_lines, create_working_copies
from orderloom.sources.copying import copy_table
from orderloom.sources.sinks import read_table, write_update
from orderloom.sources.tables import order_table_paths


def read_part_file_bytes(table_dir: str) -> list[bytes]:
    return sorted(path.read_bytes() for path in Path(table_dir).glob("part-*.parquet"))


def test_working_copies_are_byte_identical_to_sources(spark, tmp_path):
    source_paths = order_table_paths(base_dir := f"{tmp_path}/a b+c%20é")
    for i, path in enumerate(source_paths.values()):
        spark.range(i * 3, numPartitions=2).write.parquet(path, compression="gzip")
    copy_paths = create_working_copies(spark, base_dir, f"{tmp_path}/copies")
    for i, (country, path) in enumerate(source_paths.items()):
        assert read_part_file_bytes(copy_paths[country]) == read_part_file_bytes(path)
        assert sorted(
            row.id for row in read_table(spark, copy_paths[country]).collect()
        ) == list(range(i * 3))


def test_copy_preserves_partition_columns_and_updates(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "'old' AS state")
    df.write.parquet(f"{tmp_path}/parted", partitionBy="state")
    df.write.parquet(f"{tmp_path}/updated")
    write_update(
        spark.range(1),
        spark.range(1).selectExpr("id", "'new' AS state"),
        f"{tmp_path}/updated",
    )
    for table_name, expected_state in (("parted", "old"), ("updated", "new")):
        copy_table(spark, f"{tmp_path}/{table_name}", f"{tmp_path}/copy")
        assert sorted(read_table(spark, f"{tmp_path}/copy").collect()) == [
            (0, expected_state),
            (1, "old"),
            (2, "old"),
        ]


def test_item_quotes_are_replaced_once_per_record(spark):
    lines_df = parse_order_lines(
        spark.createDataFrame(
            [("CZ", "[{'sku': 'a'}, {'sku': 'b'}]")], "country string, items string"
        )
    )
    assert [row.sku for row in lines_df.collect()] == ["a", "b"]
    assert (
        lines_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("replace(replace(")
        == 1
    )
