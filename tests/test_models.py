"""Evaluate models on held-out trips and test them with very small and edge-case training sets."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector

from farehouse.functions.times import pickup_hour
from farehouse.models import (
    anomalies,
    destinations,
    fares,
    forecast,
    profiles,
    regression,
    selection,
)
from farehouse.plans import predictions, streams
from farehouse.plans.inputs import TEST_START_DATE, Inputs
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import (
    NOON,
    make_clean_trips_df,
    make_df,
    location,
    make_trip,
    make_zones_df,
)

DECEMBER = datetime(2020, 12, 5, 18)

# Each value is (job, model, maximum ratio of model error to baseline error, valid prediction range).
REGRESSIONS = {
    "duration": (
        predictions.predict_trip_duration,
        regression.DURATION_MODEL,
        0.4,
        (60, 10_800),
    ),
    "payment": (
        predictions.predict_payment_type,
        regression.CARD_PAYMENT_MODEL,
        0.92,
        (0, 1),
    ),
    "party": (
        predictions.predict_passenger_count,
        regression.PARTY_SIZE_MODEL,
        0.98,
        (1, 9),
    ),
}


def read_error_metrics(spark, output_dir):
    return spark.read.parquet(str(output_dir / "errors")).first()


@pytest.mark.parametrize("name", REGRESSIONS)
def test_regression_beats_baseline_and_saved_model_reproduces_predictions(
    spark, medium_dir, tmp_path, name
):
    job, model, max_error_ratio, _ = REGRESSIONS[name]
    result_df = job(spark, medium_dir, str(tmp_path))
    metrics = read_error_metrics(spark, tmp_path)
    test_df = Inputs(spark, medium_dir).trips.filter(
        f"pickup_time >= '{TEST_START_DATE}' AND {model.eligible}"
    )
    assert metrics.test_rows == result_df.count() == test_df.count()
    assert metrics.model_error <= max_error_ratio * metrics.baseline_error

    # Labels, and any columns that would leak them, are unavailable at inference time.
    unlabeled_df = test_df.drop(
        "dropoff_time", "passengers", "payment_type", "tip_amount", "total_amount"
    )
    rescored_df = model.score(str(tmp_path / "model"), unlabeled_df)
    assert_same_rows(
        *(
            collect_sorted_rows(scored_df.select("pickup_time", model.output))
            for scored_df in (rescored_df, result_df)
        )
    )


@pytest.mark.parametrize("name", REGRESSIONS)
def test_model_trained_on_one_trip_scores_outliers_within_range(spark, tmp_path, name):
    _, model, _, (low, high) = REGRESSIONS[name]
    outlier = make_trip(
        DECEMBER,
        pulocationid=-(2**62),
        dolocationid=2**62,
        trip_distance=1e-9,
        fare_amount=-2e9,
        vendorid=-7.0,
    )
    trips_df = make_clean_trips_df(
        spark, [make_trip(), outlier, make_trip(DECEMBER, trip_distance=100.0)]
    )
    prediction_rows = collect_sorted_rows(
        regression.train_and_test(
            model, trips_df, TEST_START_DATE, str(tmp_path), []
        ).select(model.output)
    )
    assert len(prediction_rows) == 2 and all(
        low <= prediction <= high for (prediction,) in prediction_rows
    )


def test_empty_training_set_returns_no_predictions(spark, tmp_path):
    test_df = make_clean_trips_df(spark, [make_trip(DECEMBER)])
    result_df = regression.train_and_test(
        regression.DURATION_MODEL, test_df, TEST_START_DATE, str(tmp_path), []
    )
    assert result_df.isEmpty() and result_df.columns == [
        "pickup_time",
        "duration_s",
        "predicted_s",
    ]


def test_streaming_predictions_beat_training_median(spark, medium_dir):
    scored = np.array(
        collect_sorted_rows(streams.stream_duration_predictions(spark, medium_dir))
    )
    train_df = regression.DURATION_MODEL.examples(Inputs(spark, medium_dir).trips)
    median = train_df.selectExpr("median(outcome)").first()[0]
    assert len(set(scored[:, 0])) == len(scored)
    assert (
        np.abs(scored[:, 1] - scored[:, 2]).mean()
        <= 0.4 * np.abs(scored[:, 1] - median).mean()
    )


def test_destination_hit_rate_is_at_least_twice_popularity_baseline(
    spark, medium_dir, tmp_path
):
    rows = collect_sorted_rows(
        predictions.predict_dropoff_zone(spark, medium_dir, str(tmp_path))
    )
    metrics = read_error_metrics(spark, tmp_path)
    assert all(len(set(row[3:]) - {None}) == 3 for row in rows)
    assert np.mean([row[2] not in row[3:] for row in rows]) == pytest.approx(
        metrics.model_error
    )
    assert 1 - metrics.model_error >= 2 * (1 - metrics.baseline_error)


def test_destination_predictions_fall_back_to_citywide_ranking_then_null(
    spark, tmp_path
):
    train_rows = [
        make_trip(lasting=600 + i, pulocationid=1, dolocationid=7) for i in range(30)
    ]
    train_rows += [
        make_trip(lasting=600 + i, pulocationid=2, dolocationid=8) for i in range(20)
    ]
    trips_df = make_clean_trips_df(
        spark,
        train_rows + [make_trip(DECEMBER, pulocationid=zone) for zone in (1, 2, 3)],
    )
    predictions_df = destinations.train_and_evaluate(
        trips_df, TEST_START_DATE, str(tmp_path)
    )
    assert collect_sorted_rows(
        predictions_df.select("pulocationid", *destinations.PREDICTION_COLUMNS)
    ) == [
        (1, 7, 8, None),
        (2, 8, 7, None),
        (3, 7, 8, None),
    ]


def test_demand_forecast_beats_previous_month_mean(spark, test_data, tmp_path):
    inputs = Inputs(spark, str(test_data / "sf0.1"))
    result_df = predictions.forecast_zone_demand(spark, inputs.folder, str(tmp_path))
    metrics = read_error_metrics(spark, tmp_path)
    assert (
        result_df.count()
        == result_df.select("locationid", "hour_start").distinct().count()
        == 336 * inputs.zones.count()
    )
    assert metrics.model_error <= 0.95 * metrics.baseline_error


def test_forecast_has_no_leakage_from_forecast_period(spark, tmp_path):
    history = [make_trip(datetime(2020, 11, day, 18)) for day in range(1, 31)]
    zones_df = make_zones_df(spark, [location(1), location(2)])

    def run_forecast(rows: list[dict], run_name: str) -> list[tuple]:
        history_start = date(2020, 1, 1)
        forecast_start = date(2020, 12, 1)
        return collect_sorted_rows(
            forecast.forecast_demand(
                make_clean_trips_df(spark, rows),
                zones_df,
                history_start,
                forecast_start,
                14,
                str(tmp_path / run_name),
            )
        )

    without_future = run_forecast(history, "blind")
    with_future = run_forecast(history + [make_trip(DECEMBER)], "seeing")
    assert_same_rows(
        [(zone, hour, rate) for zone, hour, _, rate in without_future],
        [(zone, hour, rate) for zone, hour, _, rate in with_future],
    )
    assert [row[:3] for row in with_future if row[2]] == [(1, DECEMBER, 1)]
    assert len(with_future) == 672 and all(
        math.isfinite(row[3]) and row[3] >= 0 for row in with_future
    )
    assert max(with_future, key=lambda row: row[3])[1].hour == 18


def test_tariff_fit_recovers_coefficients_unless_features_are_collinear(spark):
    rng = random.Random(1)
    rows = []
    for i in range(40):
        miles = rng.randint(1, 200) / 10
        minutes = rng.randint(2, 60)
        fare = 2.5 + 2 * miles + 0.25 * minutes
        pickup_time = NOON + timedelta(hours=i)
        rows.append(
            make_trip(
                pickup_time,
                minutes * 60,
                vendorid=1.0,
                trip_distance=miles,
                fare_amount=fare,
            )
        )
        rows.append(
            make_trip(
                pickup_time,
                minutes * 60,
                vendorid=2.0,
                trip_distance=minutes * 0.3,
                fare_amount=fare,
            )
        )
        rows.append(
            make_trip(
                pickup_time,
                minutes * 60,
                vendorid=3.0,
                trip_distance=0.1,
                fare_amount=fare,
            )
        )
    trips_df = make_clean_trips_df(spark, rows + [make_trip(vendorid=4.0)]).repartition(
        7
    )
    exact, collinear, constant = collect_sorted_rows(fares.fit_meter_tariffs(trips_df))
    assert exact == pytest.approx((1, 40, 2.5, 2.0, 0.25, 0.0), abs=1e-6)
    assert (collinear, constant) == (
        (2, 40, None, None, None, None),
        (3, 40, None, None, None, None),
    )


def test_zone_clusters_are_compact_converged_and_reproducible(
    spark, medium_dir, tmp_path
):
    trips_df = Inputs(spark, medium_dir).trips
    counts = Counter(
        collect_sorted_rows(trips_df.select("pulocationid", pickup_hour()))
    )
    rows = collect_sorted_rows(
        predictions.cluster_zone_profiles(spark, medium_dir, str(tmp_path))
    )
    hourly_counts = np.array(
        [[counts[zone, hour] for hour in range(24)] for zone, *_ in rows]
    )
    shares = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)
    labels = np.array([row[3] for row in rows])
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]

    assert [row[1:3] for row in rows] == list(
        zip(hourly_counts.sum(axis=1), hourly_counts.argmax(axis=1))
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    assert (assigned_distances**2).sum() <= 0.65 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    saved_profiles = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "cluster_profiles"))
    )
    assert np.allclose([row[2] for row in saved_profiles], centroids)
    assert (
        collect_sorted_rows(
            profiles.cluster_zones(trips_df.repartition(11), str(tmp_path / "again"))
        )
        == rows
    )


@pytest.mark.parametrize("different", [1, 2, 4])
def test_each_distinct_profile_gets_its_own_cluster_up_to_k(spark, tmp_path, different):
    hours = [0] * 8 + list(range(1, different))
    rows = [
        make_trip(NOON.replace(hour=hour), pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    assignments_df = profiles.cluster_zones(
        make_clean_trips_df(spark, rows), str(tmp_path), min_pickups=1
    )
    assert sorted(
        label
        for _, label in set(
            collect_sorted_rows(assignments_df.select("peak_hour", "cluster"))
        )
    ) == [*range(different)]


def test_model_selection_uses_expanding_window_and_selects_lowest_mae(
    spark, medium_dir, tmp_path
):
    rows = selection.select_duration_model(
        Inputs(spark, medium_dir).trips, str(tmp_path)
    ).collect()
    assert {row.test_month for row in rows} >= {
        date(2020, month, 1) for month in range(1, 13)
    }
    best_candidate = min(rows, key=lambda row: row.overall_mae_s).candidate
    assert (
        {row.candidate for row in rows if row.selected}
        == {best_candidate}
        != {"distance"}
    )
    fold_sizes = sorted(
        (row.training_trips, row.test_trips) for row in rows if row.selected
    )
    assert all(sum(fold) == next_fold[0] for fold, next_fold in pairwise(fold_sizes))
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_model_selection_evaluates_every_month_of_long_history(spark, tmp_path):
    pickup_times = [
        datetime(2010 + month // 12, 1 + month % 12, 5, 12) for month in range(120)
    ]
    trips_df = make_clean_trips_df(
        spark,
        [
            make_trip(ts, 200 * miles, trip_distance=float(miles))
            for ts in pickup_times
            for miles in (2, 5)
        ],
    )
    result_df = selection.select_duration_model(
        trips_df, str(tmp_path), {"distance": selection.CANDIDATE_MODELS["distance"]}
    )
    assert sorted(row.test_month for row in result_df.collect()) == [
        ts.date().replace(day=1) for ts in pickup_times[1:]
    ]
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_kmeans_raises_if_every_restart_has_an_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(profiles, "_MOST_STARTS", 3)
    points_df = make_df(spark, [([0.0],), ([1.0],), ([1.0],)], "profile array<double>")
    with pytest.raises(RuntimeError, match="empty"):
        profiles._fit_best_kmeans(
            points_df.select(array_to_vector("profile").alias("features")), 3
        )


def test_bad_zone_coordinates_do_not_affect_anomaly_score(spark):
    rows = [
        make_trip(NOON + timedelta(minutes=i), pulocationid=1, dolocationid=2)
        for i in range(200)
    ]
    rows += [
        make_trip(NOON, pulocationid=1, dolocationid=3),
        make_trip(NOON, pulocationid=1, dolocationid=4),
    ]
    lookup_rows = [
        location(1),
        location(2),
        location(3, latitude=-30.0, longitude=150.0),
    ]
    ranked_df = anomalies.rank_anomalies(
        make_clean_trips_df(spark, rows), make_zones_df(spark, lookup_rows)
    )
    scores = dict(collect_sorted_rows(ranked_df.select("dolocationid", "score")))
    assert scores[3] == scores[4]


def test_trips_with_inconsistent_fields_rank_as_top_anomalies(spark):
    rng = random.Random(2)

    def make_metered_trip(
        offset_minutes: int, miles: float, charged_miles: float, **overrides
    ) -> dict:
        fare = 2.5 + 2.5 * charged_miles
        fields = {
            "trip_distance": miles,
            "fare_amount": fare,
            "total_amount": fare + 0.8,
        }
        return make_trip(
            NOON + timedelta(minutes=offset_minutes),
            int(miles * rng.uniform(200, 280)),
            **fields | overrides,
        )

    rows = [
        make_metered_trip(i, miles, miles)
        for i in range(400)
        for miles in [rng.uniform(1, 20)]
    ]
    rows += [
        make_metered_trip(500, 1.5, 19, vendorid=7.0),
        make_metered_trip(501, 5, 5, vendorid=8.0, total_amount=40.0),
    ]
    rows += [
        make_metered_trip(
            502,
            5,
            5,
            fare_amount=-15.0,
            mta_tax=-0.5,
            improvement_surcharge=-0.3,
            total_amount=-15.8,
        )
    ]
    ranked_df = anomalies.rank_anomalies(
        make_clean_trips_df(spark, rows), make_zones_df(spark, [location(9)])
    )
    assert sorted(
        rank for (rank,) in collect_sorted_rows(ranked_df.select("audit_rank"))
    ) == list(range(1, len(rows) + 1))
    top_anomalies = dict(
        collect_sorted_rows(
            ranked_df.filter("audit_rank <= 2").select("vendorid", "reason")
        )
    )
    assert top_anomalies == {7: "fare", 8: "itemisation"}


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (predictions.predict_trip_duration, "predicted_s"),
        (predictions.predict_payment_type, "card_probability"),
        (predictions.predict_passenger_count, "expected_passengers"),
        (predictions.forecast_zone_demand, "forecast"),
        (predictions.select_duration_model, "mae_s"),
        (predictions.score_unusual_trips, "score"),
    ],
)
def test_outputs_are_finite_for_extreme_values_and_out_of_range_years(
    spark, awkward_dir, job, answer
):
    outputs = [
        value
        for (value,) in collect_sorted_rows(job(spark, awkward_dir).select(answer))
    ]
    assert outputs and all(math.isfinite(value) and value >= 0 for value in outputs)


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_dropoff_zone,
        predictions.forecast_zone_demand,
        predictions.cluster_zone_profiles,
        predictions.select_duration_model,
        predictions.score_unusual_trips,
        streams.stream_duration_predictions,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
