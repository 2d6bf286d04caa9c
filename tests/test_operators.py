import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators import kmeans
from orderloom.operators.bounded import collect_at_most
from orderloom.operators.columns import (
    add_missing_columns,
    union_with_tag,
    union_by_name,
)
from orderloom.operators.components import connected_components
from orderloom.operators.distributions import percentile, with_cumulative_counts
from orderloom.operators.joins import (
    detect_skewed_keys,
    null_safe_join,
    skew_safe_join,
    with_group_aggregates,
)
from orderloom.operators.running import OrderedGroups
from orderloom.operators.silhouette import with_silhouette
from orderloom.reports.histories import build_order_histories
from orderloom.session import MIN_HEAVY_ROWS_KEY, configured
from tests import brute_force
from tests.building import create_df, override_conf
from tests.comparing import assert_same_rows

FEATURE_COLUMNS = ("x", "y")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where the 'hot' and null keys each hold about a third of the rows, with many ties on `time`."""
    rng = random.Random(2)
    keys = ["hot", None, *(f"k{n}" for n in range(100))]
    rows = [
        (
            rng.choices(keys, [100, 100] + [1] * 100)[0],
            rng.randrange(30),
            n,
            rng.choice([None, 1, 5]),
        )
        for n in range(1500)
    ]
    return create_df(spark, "key string, time bigint, id int, amount int", rows)


def create_points_df(spark, **groups):
    rows = [
        (group, float(x), float(y))
        for group, points in groups.items()
        for x, y in points
    ]
    return create_df(spark, "group string, x double, y double", rows)


def test_added_columns_default_to_empty_string_while_union_fills_null(spark):
    cz_df = create_df(spark, "items string", [("x",)])
    sk_df = create_df(spark, "note string, items string", [("n", "y")])
    union_df = union_with_tag(
        {"CZ": add_missing_columns(cz_df, ["ITEMS", "payment"]), "SK": sk_df}
    )
    assert union_df.columns == ["country", "items", "payment", "note"]
    assert_same_rows(union_df, [("CZ", "x", "", None), ("SK", "y", None, "n")])
    with pytest.raises(ValueError, match="at least one"):
        union_by_name([])


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_at_most(spark.range(3), 2, "things")


def test_only_hot_keys_are_detected_as_skewed(skewed, slicing):
    assert_same_rows(
        skewed.where(detect_skewed_keys(skewed, ["key"])).select("key").distinct(),
        [("hot",), (None,)],
    )


def test_small_tables_have_no_skewed_keys(skewed):
    assert detect_skewed_keys(skewed, ["key"]) is None


def test_slices_are_small_even_when_all_times_tie(skewed, slicing):
    tied_df = skewed.withColumn("time", F.lit(0))
    sliced_df = (
        OrderedGroups(tied_df, ["key"], ["time", "id"])
        .sliced(detect_skewed_keys(tied_df, ["key"]))
        .rows
    )
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 1500 / 8
    )


def test_sliced_running_aggregates_match_standard_window(skewed, slicing):
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(preceding),
        F.max("id").over(preceding),
        F.min("id").over(following),
    )
    groups = OrderedGroups(skewed, ["key"], ["time", "id"]).sliced(
        detect_skewed_keys(skewed, ["key"])
    )
    aggregated = groups.preceding(
        total=(F.sum, "amount"), most=(F.max, "id")
    ).following(least=(F.min, "id"))
    assert_same_rows(aggregated.result(), expected_df)


def test_order_history_excludes_tied_timestamps_across_slices(skewed, slicing):
    preceding = (
        Window.partitionBy("key")
        .orderBy("time")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    orders_df = skewed.selectExpr(
        "'CZ' AS country",
        "id AS increment_id",
        "key AS customer_email",
        "make_timestamp_ntz(2022, 1, 1, 0, 0, time) AS created_at",
        "amount AS total_paid",
    )
    previous_paid = F.coalesce(F.sum("amount").over(preceding), F.lit(0))
    history_exprs = (
        F.count("*").over(preceding),
        previous_paid,
        F.max("time").over(preceding),
    )
    expected_df = skewed.select(
        "id", *[F.when(F.col("key").isNotNull(), expr) for expr in history_exprs]
    )
    columns = (
        "increment_id",
        "n_previous_orders",
        "previous_paid",
        F.second("previous_created_at"),
    )
    assert_same_rows(build_order_histories(orders_df).select(*columns), expected_df)


def test_salted_group_aggregates_match_standard_window(skewed):
    window = Window.partitionBy("key")
    actual_df = with_group_aggregates(
        skewed, ["key"], ["id"], {"least": (F.min, "id"), "total": (F.sum, "amount")}
    )
    assert_same_rows(
        actual_df,
        skewed.select("*", F.min("id").over(window), F.sum("amount").over(window)),
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, slicing, how):
    lookup_df = create_df(
        spark, "key string, value int", [(None, 1), ("k1", 2), ("unused", 3)]
    )
    assert_same_rows(
        skew_safe_join(skewed, lookup_df, ["key"], ["id"], how),
        null_safe_join(skewed, lookup_df, ["key"], how),
    )


def test_skewed_join_keys_are_distributed_across_partitions_without_aqe(
    spark, skewed, slicing
):
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = skew_safe_join(
            skewed, skewed.select("key").distinct(), ["key"], ["id"]
        )
        key_partitions = (
            joined_df.select("key", F.spark_partition_id()).distinct().collect()
        )
    assert (
        min(
            sum(key == skewed_key for key, _ in key_partitions)
            for skewed_key in ("hot", None)
        )
        >= 4
    )


def test_percentiles_are_exact_across_bands(spark):
    values = np.random.default_rng(3).integers(-50, 400, 1000)
    df = create_df(
        spark, "key string, value bigint", [(None, int(value)) for value in values]
    )
    histogram_df = df.groupBy("key", "value").count()
    cumulative_df = with_cumulative_counts(
        histogram_df, ["key"], ["count"], band_width=7
    )
    actual = cumulative_df.agg(
        *[percentile(percent, "count") for percent in (1, 50, 99, 100)]
    ).first()
    assert list(actual) == [sorted(values)[rank - 1] for rank in (10, 500, 990, 1000)]


@pytest.mark.parametrize("heavy_rows", [1, 1000])
def test_connected_components_of_long_chain_star_and_cycle(spark, heavy_rows):
    chain = random.Random(4).sample(range(100), 100)
    star = [(250, n) for n in range(200, 300)]
    cycle = [(500, 501), (501, 502), (502, 500)]
    edges = [*pairwise(chain), *star, *cycle, (9, 9), (900, 900)]
    expected = [
        *((n, 0) for n in range(1, 100)),
        *((n, 200) for n in range(201, 300)),
        (501, 500),
        (502, 500),
    ]
    with override_conf(spark, MIN_HEAVY_ROWS_KEY, heavy_rows):
        assert_same_rows(
            connected_components(create_df(spark, "node int, other int", edges * 2)),
            expected,
        )


def test_connected_components_without_edges(spark):
    assert (
        connected_components(create_df(spark, "node int, other int", [])).count() == 0
    )


def test_kmeans_matches_lloyd_and_keeps_center_of_empty_cluster(spark):
    rng = np.random.default_rng(5)
    initial_centers = [[0.2, 0.2], [0.3, 0.3], [9.0, 9.0]]
    groups = {"a": rng.random((200, 2)), "b": rng.random((7, 2))}
    results = kmeans.run_kmeans(
        create_points_df(spark, **groups),
        FEATURE_COLUMNS,
        dict.fromkeys(groups, initial_centers),
        passes=4,
    )
    for group, points in groups.items():
        centers, sizes = brute_force.run_lloyd_kmeans(points, initial_centers, 4)
        assert (
            np.allclose(results[group].means, centers)
            and results[group].sizes == sizes.tolist()
        )


def test_assign_breaks_ties_by_lowest_segment(spark):
    assigned_df = kmeans.assign(
        create_points_df(spark, a=[(0.5, 0)]),
        FEATURE_COLUMNS,
        [("a", [[9.0, 9.0], [1.0, 0.0], [0.0, 0.0]])],
    )
    assert assigned_df.first().segment == 1


def test_fit_does_not_depend_on_partitioning(spark):
    points_df = create_points_df(spark, a=np.random.default_rng(6).random((500, 2)))
    single_partition_fit, multi_partition_fit = (
        kmeans.fit(points_df.repartition(n), FEATURE_COLUMNS, [4], seed=1)["a", 4]
        for n in (1, 7)
    )
    assert (
        single_partition_fit.centers == multi_partition_fit.centers
        and single_partition_fit.sizes == multi_partition_fit.sizes
    )


def test_fit_converges_on_full_dataset_or_warns(spark):
    points = np.random.default_rng(8).random((3000, 2)) ** 3
    centers = kmeans.fit(
        create_points_df(spark, a=points), FEATURE_COLUMNS, [6], seed=1
    )["a", 6].centers
    assert (
        np.linalg.norm(
            brute_force.run_lloyd_kmeans(points, centers, 1)[0] - centers, axis=1
        ).max()
        <= 1e-4
    )
    with pytest.warns(UserWarning, match="not settled after 1 passes"):
        kmeans.fit(
            create_points_df(spark, a=points),
            FEATURE_COLUMNS,
            [6],
            seed=1,
            max_passes=1,
        )


def test_fit_finds_as_many_segments_as_distinct_points_allow(spark):
    groups = {
        "crowded": [(0, 0), (0.001, 0), (0.002, 0), (0.003, 0), (1, 1)],
        "few": [(0.1, 0.3)] * 3 + [(1, 0)],
    }
    fits = kmeans.fit(create_points_df(spark, **groups), FEATURE_COLUMNS, [4], seed=1)
    assert len(fits["crowded", 4].sizes) == 4 and min(fits["crowded", 4].sizes) > 0
    assert fits["few", 4].sizes == [3, 1]


def test_silhouette_scores_match_pairwise_definition(spark):
    points = np.vstack([np.random.default_rng(7).random((60, 2)), [[0.1, 0.7]] * 4])
    labels = np.array([0] * 30 + [1] * 29 + [2, 3, 3, 4, 4])
    rows = [
        ("a", n, int(label), *map(float, point))
        for n, (label, point) in enumerate(zip(labels, points))
    ]
    rows += [("undivided", 100, 0, 0.0, 0.0), ("undivided", 101, 0, 1.0, 0.0)]
    scored_df = with_silhouette(
        create_df(spark, "shop string, id int, segment int, x double, y double", rows),
        FEATURE_COLUMNS,
        "shop",
    )
    expected = [
        *enumerate(brute_force.silhouette_scores(points, labels).tolist()),
        (100, None),
        (101, None),
    ]
    assert_same_rows(scored_df.select("id", "silhouette"), expected)
