from collections import Counter
from datetime import date
from itertools import pairwise, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from orderloom.operators.orders import CUSTOMER_ORDERS_SQL
from orderloom.rfm import (
    bisecting,
    evaluation,
    features,
    migration,
    outcomes,
    repurchase,
    scores,
    segmentation,
)
from orderloom.rfm.features import FEATURE_SCHEMA
from orderloom.rfm.scaling import SCALED_FEATURES, SCALED_FEATURES_SQL, Scaling
from orderloom.rfm.segmentation import ASSIGNMENT_COLUMNS, CENTER_COLUMNS, Segmentation
from orderloom.settings import EVAL_DATES, REPORT_DATES, SNAPSHOT_DATES, TRAIN_DATES
from tests.brute_force import (
    equal_width_binning_cost,
    run_lloyd_kmeans,
    silhouette_scores,
    squared_distances,
)
from tests.building import at, list_parquet_files, create_df, lines
from tests.comparing import assert_same_rows, fetch_rows

JANUARY, FEBRUARY, MARCH, APRIL = TRAIN_DATES


@pytest.fixture(scope="module")
def scaled(small_dir):
    return pd.DataFrame(fetch_rows(small_dir, SCALED_FEATURES_SQL))


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return features.materialize_features(spark, small_dir, SNAPSHOT_DATES)


@pytest.fixture(scope="module")
def backtest(stored):
    return evaluation.backtest(stored).collect()


@pytest.fixture(scope="module")
def monthly_orders(small_dir):
    """Return each customer's order count and total paid for the month starting at each snapshot date."""
    query = f"""SELECT CAST(date_trunc('month', created_at) AS DATE) AS snapshot_date, country, customer_email,
                         1 AS bought, count(*) AS orders, sum(total_paid) AS paid
                  FROM ({CUSTOMER_ORDERS_SQL}) GROUP BY ALL"""
    return pd.DataFrame(fetch_rows(small_dir, query))


def get_points_for_dates(scaled, dates):
    return scaled[scaled.snapshot_date.isin(dates)][list(SCALED_FEATURES)].to_numpy()


def check_assignments(assignments_df, scaled, allowed_cost):
    """Validate cluster assignments and return each point's squared distance to its assigned center and to all centers."""
    train_pdf = scaled[scaled.snapshot_date.isin(TRAIN_DATES)]
    assert_same_rows(
        assignments_df.select(*scaled.columns), train_pdf.itertuples(index=False)
    )
    pdf = assignments_df.toPandas()
    points = pdf[list(SCALED_FEATURES)].to_numpy()
    assigned_centers = pdf[list(CENTER_COLUMNS)].to_numpy()
    assert (
        set(pdf.segment) == set(range(5))
        and len(np.unique(assigned_centers, axis=0)) == 5
    )
    assert (
        np.abs(
            pdf.groupby("segment")[list(SCALED_FEATURES)].transform("mean").to_numpy()
            - assigned_centers
        ).max()
        < 0.02
    )
    distances = ((points - assigned_centers) ** 2).sum(axis=1)
    assert distances.sum() <= allowed_cost * equal_width_binning_cost(points, 5)
    return distances, squared_distances(points, np.unique(assigned_centers, axis=0))


def check_clustering_metrics(row, points):
    distances = squared_distances(points, row.centers)
    assert row.n_points == len(points) and row.cost == pytest.approx(
        distances.min(axis=1).sum()
    )
    assert row.silhouette == pytest.approx(
        silhouette_scores(points, distances.argmin(axis=1)).mean()
    )


def test_order_at_snapshot_cutoff_counts_only_in_later_snapshots(spark):
    midnight_order = {
        "increment_id": "2",
        "created_at": at("2022-02-01"),
        "total_paid": 0.204,
    }
    lines_df = lines(spark, {"total_paid": 0.104}, midnight_order)
    actual = features.customer_features(lines_df, [MARCH, JANUARY, FEBRUARY]).drop(
        "country", "customer_email"
    )
    assert_same_rows(actual, [(FEBRUARY, 22, 1, 0.1), (MARCH, 28, 2, 0.3)])


def test_point_in_time_features_do_not_leak_future_updates(spark):
    correction = {
        "updated_at": at("2022-03-01"),
        "total_paid": 9.0,
        "customer_email": "a",
    }
    actual = features.point_in_time_features(
        lines(spark, {"customer_email": "b"}, correction), TRAIN_DATES
    )
    expected = [(FEBRUARY, "b", 0.0), (MARCH, "b", 0.0), (APRIL, "a", 9.0)]
    assert_same_rows(
        actual.select("snapshot_date", "customer_email", "monetary"), expected
    )


def test_writing_snapshot_preserves_other_partitions(spark, small_dir, tmp_path):
    target = str(tmp_path / "features")
    features.rfm_features(spark, small_dir, [JANUARY, FEBRUARY], target)
    january_files = list_parquet_files(f"{target}/snapshot_date={JANUARY}")
    rerun_df = features.rfm_features(spark, small_dir, [FEBRUARY, MARCH], target)
    assert january_files and january_files == list_parquet_files(
        f"{target}/snapshot_date={JANUARY}"
    )
    expected = fetch_rows(
        small_dir,
        f"FROM ({features.FEATURES_SQL}) WHERE month(snapshot_date) IN (2, 3)",
    )
    assert_same_rows(rerun_df, [row.values() for row in expected])


def test_scaling_neither_clips_nor_divides_by_zero(spark):
    train_df = create_df(
        spark,
        FEATURE_SCHEMA,
        [(JANUARY, "CZ", "a", 10, 1, 0.0), (JANUARY, "CZ", "b", 20, 1, 4.0)],
    )
    eval_df = create_df(
        spark,
        FEATURE_SCHEMA,
        [(MARCH, "CZ", "a", 40, 7, -1.0), (MARCH, "SK", "a", 1, 1, 1.0)],
    )
    assert_same_rows(
        Scaling.fit(train_df).apply(eval_df).select(*SCALED_FEATURES),
        [(3.0, 0.5, -0.25)],
    )


def test_kmeans_beats_recency_binning_and_saved_model_round_trips(
    spark, small_dir, scaled, stored, tmp_path
):
    assignments_df = segmentation.rfm_kmeans_segments(
        spark, small_dir, model_path=str(tmp_path / "model")
    )
    assigned_distances, all_distances = check_assignments(
        assignments_df, scaled, allowed_cost=1.0
    )
    assert np.allclose(assigned_distances, all_distances.min(axis=1))
    assert Segmentation.load(
        spark, str(tmp_path / "model")
    ) == segmentation.train_segmentation(stored)


def test_bisecting_assignments_are_valid_and_saved_model_round_trips(
    spark, small_dir, scaled, stored, tmp_path
):
    assignments_df = bisecting.rfm_bisecting_segments(
        spark, small_dir, model_path=str(tmp_path / "model")
    )
    check_assignments(assignments_df, scaled, allowed_cost=1.5)
    rescored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        stored.where(features.in_snapshots(TRAIN_DATES))
    )
    assert_same_rows(rescored_df.select(*ASSIGNMENT_COLUMNS), assignments_df)


def test_seeded_bisecting_is_deterministic_across_partition_counts(stored):
    train_df = stored.where(features.in_snapshots(TRAIN_DATES))
    single_partition_df, multi_partition_df = (
        bisecting.train_bisecting_kmeans(train_df.repartition(n)).transform(train_df)
        for n in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_bisecting_splits_nearly_identical_customers(spark):
    amounts = [0.0, 0.0, 0.1, 0.3, 0.7, 1000.0]
    features_df = create_df(
        spark,
        FEATURE_SCHEMA,
        [(JANUARY, "CZ", str(n), 1, 1, paid) for n, paid in enumerate(amounts)],
    )
    leaves = (
        bisecting.train_bisecting_kmeans(features_df)
        .transform(features_df)
        .select("segment", "monetary")
        .distinct()
        .collect()
    )
    assert sorted(leaf.segment for leaf in leaves) == list(range(5))


def test_kmeans_with_fixed_initial_centers_matches_twenty_lloyd_iterations(
    spark, small_dir, scaled
):
    expected = []
    for country, country_pdf in scaled.groupby("country"):
        centers, sizes = run_lloyd_kmeans(
            get_points_for_dates(country_pdf, TRAIN_DATES),
            segmentation.BASELINE_CENTERS,
            20,
        )
        expected += [
            (country, n, size, *centers[n].tolist())
            for n, size in enumerate(sizes.tolist())
        ]
    assert_same_rows(segmentation.rfm_kmeans_fixed_start(spark, small_dir), expected)


def test_choose_k_saves_model_with_best_silhouette(spark, small_dir, scaled, tmp_path):
    candidates = evaluation.rfm_choose_k(
        spark, small_dir, str(tmp_path / "model")
    ).collect()
    points = get_points_for_dates(scaled, TRAIN_DATES)
    assert (
        [len(row.centers) for row in candidates]
        == [row.k for row in candidates]
        == list(range(2, 9))
    )
    for row in candidates:
        check_clustering_metrics(row, points)
        assert row.cost <= 1.01 * equal_width_binning_cost(points, row.k)
    best = max(candidates, key=lambda row: row.silhouette)
    assert [row for row in candidates if row.is_best] == [best]
    assert Segmentation.load(spark, str(tmp_path / "model")).centers == best.centers


def test_candidate_k_is_capped_at_distinct_point_count(spark, tmp_path):
    features_df = create_df(
        spark,
        FEATURE_SCHEMA,
        [(JANUARY, "CZ", str(n), n % 3, 1, 5.0) for n in range(9)],
    )
    candidates_df = evaluation.select_segment_count(
        features_df, str(tmp_path / "model")
    )
    assert_same_rows(candidates_df.select("k", "is_best"), [(2, False), (3, True)])


def test_backtest_evaluates_each_model_on_training_and_later_snapshots(
    backtest, scaled
):
    assert [row[:2] for row in backtest] == [
        (train_date, eval_date)
        for train_date in TRAIN_DATES
        for eval_date in SNAPSHOT_DATES
        if eval_date >= train_date
    ]
    for row in backtest:
        check_clustering_metrics(row, get_points_for_dates(scaled, [row.eval_date]))
        if row.train_date == row.eval_date:
            assert row.cost <= equal_width_binning_cost(
                get_points_for_dates(scaled, [row.train_date]), 5
            )


def test_stability_optimally_matches_segments_of_consecutive_models(
    stored, backtest, scaled
):
    centers = {row.train_date: row.centers for row in backtest}
    stability_rows = evaluation.evaluate_stability(stored).collect()
    for previous_date, train_date in pairwise(TRAIN_DATES):
        labels = [
            squared_distances(
                get_points_for_dates(scaled, [train_date]), centers[d]
            ).argmin(axis=1)
            for d in (train_date, previous_date)
        ]
        overlap_counts, matches = Counter(zip(*labels)), [
            row for row in stability_rows if row.train_date == train_date
        ]
        assert (
            sorted(row.previous_segment for row in matches)
            == [row.segment for row in matches]
            == list(range(5))
        )
        max_overlap = max(
            sum(overlap_counts[pair] for pair in enumerate(permutation))
            for permutation in permutations(range(5))
        )
        assert sum(row.n_shared for row in matches) == max_overlap
        for row in matches:
            assert row.center == centers[train_date][row.segment]
            assert row.previous_center == centers[previous_date][row.previous_segment]
            assert row.n_shared == overlap_counts[row.segment, row.previous_segment]
            assert row.n_points == (labels[0] == row.segment).sum()


def test_optimal_assignment_is_not_greedy_and_handles_rectangular_matrices():
    assert evaluation.find_optimal_assignment([[9, 8], [8, 0]]) == [1, 0]
    assert evaluation.find_optimal_assignment([[1], [5], [2]]) == [None, 0, None]
    assert evaluation.find_optimal_assignment([[1, 5, 2]]) == [1]


def test_scoring_and_migration_match_saved_model(
    spark, small_dir, scaled, stored, tmp_path
):
    scored_df = segmentation.rfm_score_eval_dates(spark, small_dir, str(tmp_path))
    centers = Segmentation.load(spark, str(tmp_path / "model")).centers
    rows = list(scaled[scaled.snapshot_date.isin(EVAL_DATES)].itertuples(index=False))
    labels = (
        squared_distances(get_points_for_dates(scaled, EVAL_DATES), centers)
        .argmin(axis=1)
        .tolist()
    )
    assert_same_rows(
        scored_df, [(*row, label, *centers[label]) for row, label in zip(rows, labels)]
    )

    segment_by_key = {row[:3]: label for row, label in zip(rows, labels)}
    transitions = [
        (
            day,
            country,
            segment_by_key.get((date(2022, day.month - 1, 1), country, email)),
            label,
        )
        for (day, country, email), label in segment_by_key.items()
        if day > FEBRUARY
    ]
    origin_counts = Counter(transition[:3] for transition in transitions)
    expected = [
        (*transition, n, n / origin_counts[transition[:3]])
        for transition, n in Counter(transitions).items()
    ]
    assert_same_rows(migration.rfm_segment_migration(spark, small_dir), expected)

    files_before = list_parquet_files(tmp_path / "assignments")
    segmentation.score_snapshots(
        stored, str(tmp_path / "model"), [MARCH], str(tmp_path / "assignments")
    )
    assert {
        file.parent.name
        for file in files_before - list_parquet_files(tmp_path / "assignments")
    } == {f"snapshot_date={MARCH}"}


def test_per_country_models_number_segments_by_descending_spend(
    spark, small_dir, tmp_path
):
    profiles_df = segmentation.rfm_country_segment_profiles(
        spark, small_dir, str(tmp_path)
    )
    features_pdf = pd.DataFrame(fetch_rows(small_dir, features.FEATURES_SQL))
    expected = []
    for country, country_pdf in features_pdf[
        features_pdf.snapshot_date.isin(REPORT_DATES)
    ].groupby("country"):
        values = country_pdf[list(features.FEATURES)].to_numpy()
        points = (values - values.min(axis=0)) / np.ptp(values, axis=0)
        centers = Segmentation.load(spark, str(tmp_path / "models" / country)).centers
        distances = squared_distances(points, centers)
        members = [values[distances.argmin(axis=1) == segment] for segment in range(5)]
        means = [group.mean(axis=0).tolist() for group in members]
        assert distances.min(axis=1).sum() <= equal_width_binning_cost(points, 5)
        assert means == sorted(means, key=lambda mean: -mean[2])
        expected += [
            (country, n, len(members[n]), *means[n], *centers[n]) for n in range(5)
        ]
    assert_same_rows(profiles_df, expected)


def test_approx_quintile_boundaries_are_within_rank_error_tolerance(spark, rough_dir):
    feature_groups = dict(
        iter(
            pd.DataFrame(fetch_rows(rough_dir, features.FEATURES_SQL)).groupby(
                ["snapshot_date", "country"]
            )
        )
    )
    quantiles = scores.approx_rfm_quantiles(spark, rough_dir).collect()
    assert len(quantiles) == len(feature_groups) * 3 * 4
    for row in quantiles:
        values = feature_groups[row.snapshot_date, row.country][row.feature]
        assert row.n_customers == len(values) and (values == row.boundary).any()
        assert (values < row.boundary).sum() <= len(values) * (
            row.percent + 0.2
        ) / 100 + 1
        assert (values <= row.boundary).sum() >= len(values) * (
            row.percent - 0.2
        ) / 100 - 1


def test_segment_outcomes_match_next_month_orders(
    spark, small_dir, stored, scaled, monthly_orders
):
    eval_pdf = (
        scaled[scaled.snapshot_date.isin(EVAL_DATES)]
        .merge(monthly_orders, how="left")
        .fillna(0)
    )
    distances = squared_distances(
        get_points_for_dates(eval_pdf, EVAL_DATES),
        segmentation.train_segmentation(stored).centers,
    )
    expected = []
    for key, shop_pdf in eval_pdf.assign(segment=distances.argmin(axis=1)).groupby(
        ["snapshot_date", "country"]
    ):
        for segment, segment_pdf in shop_pdf.groupby("segment"):
            lift = (
                float(segment_pdf.bought.mean() / shop_pdf.bought.mean())
                if shop_pdf.bought.any()
                else None
            )
            counts = (
                len(segment_pdf),
                int(segment_pdf.bought.sum()),
                int(segment_pdf.orders.sum()),
            )
            expected.append(
                (*key, segment, *counts, float(segment_pdf.paid.sum()), lift)
            )
    assert_same_rows(outcomes.rfm_segment_outcomes(spark, small_dir), expected)


def test_repurchase_model_beats_random_baseline_on_holdout_months(
    spark, small_dir, monthly_orders, tmp_path
):
    metrics = repurchase.rfm_repurchase_model(
        spark, small_dir, model_path=str(tmp_path / "model")
    ).collect()
    assert sorted(row.snapshot_date for row in metrics) == list(
        SNAPSHOT_DATES[len(TRAIN_DATES) :]
    )
    assert np.mean([row.auc for row in metrics]) > 0.65

    point_in_time_df = features.rfm_point_in_time(spark, small_dir)
    scored_pdf = repurchase.with_repurchase_probability(
        PipelineModel.load(str(tmp_path / "model")), point_in_time_df
    ).toPandas()
    scored_pdf = scored_pdf.merge(monthly_orders, how="left").fillna(0)
    for row in metrics:
        month_pdf = scored_pdf[scored_pdf.snapshot_date == row.snapshot_date]
        buyer_scores, non_buyer_scores = (
            month_pdf.chance[month_pdf.bought == bought].to_numpy() for bought in (1, 0)
        )
        assert (row.n_customers, row.n_buyers) == (len(month_pdf), len(buyer_scores))
        assert row.expected_buyers == pytest.approx(month_pdf.chance.sum())
        assert row.auc == pytest.approx(
            np.sign(buyer_scores[:, None] - non_buyer_scores).mean() / 2 + 0.5,
            abs=1e-12,
        )
