import pytest
from pyspark.sql import functions as F

from orderloom.llm import tables
from orderloom.llm.tables import join_with_bitmap_filter
from tests.building import create_df, override_conf
from tests.llm.building import as_if_large, add_conflicting_columns


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("max_bits", [10, 64, 1 << 29])
def test_bitmap_filtered_join_matches_plain_join_at_any_saturation(
    spark, monkeypatch, how, max_bits
):
    monkeypatch.setattr(tables, "_MAX_SIEVE_BITS", max_bits)
    left_df = add_conflicting_columns(
        create_df(spark, "id int", [(key,) for key in [*range(-50, 150), 7, 7, None]])
    )
    right_df = create_df(
        spark,
        "id bigint, value bigint",
        [(key, key) for key in [*range(-21, 200, 7), None]],
    )
    actual_df = join_with_bitmap_filter(left_df, right_df, "id", how)
    expected_df = left_df.join(right_df, "id", how)
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_stages_disable_vectored_io_unless_explicitly_enabled(spark):
    vectored_io_key = "parquet.hadoop.vectored.io.enabled"
    with tables.stages(spark):
        assert spark.conf.get(vectored_io_key, None) == "false"
    with override_conf(spark, vectored_io_key, "true"), tables.stages(spark):
        assert spark.conf.get(vectored_io_key) == "true"


def test_empty_bitmap_filter_matches_no_rows(spark):
    df = spark.range(10)
    assert [
        join_with_bitmap_filter(df, spark.range(0), "id", how).count()
        for how in ("semi", "anti")
    ] == [0, 10]


def test_bitmap_filter_drops_most_unmatched_rows_before_join(spark, monkeypatch):
    monkeypatch.setattr(tables, "join_spread", lambda candidates, *_: candidates)
    with as_if_large(spark):
        candidates_df = join_with_bitmap_filter(
            spark.range(100_000),
            spark.range(0, 100_000, 20),
            "id",
            "semi",
            spread_by="id",
        )
        counts = dict(candidates_df.groupBy(F.col("id") % 20 == 0).count().collect())
    assert counts[True] == 5000 and counts[False] < 0.04 * 95_000
