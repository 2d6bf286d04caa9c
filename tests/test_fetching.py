"""Tests for per-task memory use when reading file contents, using synthetic files."""

from unittest.mock import patch

from orderloom.sources.fetching import fetch_contents


def test_fetch_contents_yields_size_bounded_batches(spark, tmp_path):
    contents = {tmp_path / f"{i}.csv": f"{i:03}\n" * 25_000 for i in range(100)}
    for path, content in contents.items():
        path.write_text(content)
    files_df = spark.createDataFrame(
        [(f"file:{path}", 100_000) for path in contents],
        "uri string, size_bytes bigint",
    )
    with patch.object(type(files_df), "mapInArrow") as mock_map_in_arrow:
        fetch_contents(files_df)
    batches = list(
        mock_map_in_arrow.call_args.args[0](
            files_df.toArrow().combine_chunks().to_batches()
        )
    )
    assert [
        content for batch in batches for content in batch["content"].to_pylist()
    ] == list(contents.values())
    assert max(batch.nbytes for batch in batches) < 2 << 20
