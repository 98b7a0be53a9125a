"""Tests for model accuracy on held-out trips, data leakage and determinism."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr, lit, when

from farehouse.learning import queries
from farehouse.learning.anomalies import find_anomalous_trips
from farehouse.learning.queries import HELD_OUT_MONTH, HELD_OUT_TRIPS_FROM
from farehouse.learning.rhythm_clusters import cluster_zones
from farehouse.learning.trip_models import predict_durations, predict_generous_tips
from farehouse.learning.zone_outlook import forecast_daily_pickups, predict_tiers
from farehouse.models import inputs
from farehouse.models.demand import TIERS, monthly_demand
from farehouse.models.staging import stage_trips
from farehouse.scratch import eager_checkpoint
from farehouse.specs import render_spec
from tests.awkward import write_edge_case_tables
from tests.builders import at, raw, trip, zones
from tests.comparing import sort_rows, fetch_sql_rows, values

MODELS = {
    "predicted_minutes": lambda trips, zone_lookup: predict_durations(
        trips, zone_lookup, HELD_OUT_TRIPS_FROM
    ),
    "probability": lambda trips, zone_lookup: predict_generous_tips(
        trips, zone_lookup, HELD_OUT_TRIPS_FROM
    ),
    "forecast_trips": lambda trips, _: forecast_daily_pickups(trips, HELD_OUT_MONTH),
    "p_medium": lambda trips, _: predict_tiers(
        eager_checkpoint(monthly_demand(trips)), HELD_OUT_MONTH
    ),
}


@pytest.fixture(params=["small_tables", "medium_tables", "large_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_duration_model_halves_median_baseline_error(spark, data_dir):
    query = f"""
        SELECT median(minutes) FILTER (month < '2024-11-01'), count(*) FILTER (month >= '2024-11-01')
        FROM ({render_spec("trips")})"""
    [(train_median, held_out_count)] = fetch_sql_rows(query, data_dir)
    scored = queries.trip_duration_model(spark, data_dir).toArrow().to_pandas()
    assert scored.trip_id.nunique() == len(scored) == held_out_count
    median_abs_error = (scored.predicted_minutes - scored.actual_minutes).abs().median()
    assert (
        median_abs_error <= 0.5 * (scored.actual_minutes - train_median).abs().median()
    )


def test_tip_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    scored = queries.generous_tip_model(spark, data_dir).toArrow().to_pandas()
    positive_count = scored.is_generous.sum()
    mean_rank = scored.probability.rank()[scored.is_generous].mean()
    roc_auc = (mean_rank - (positive_count + 1) / 2) / (len(scored) - positive_count)
    assert roc_auc >= 0.7
    assert scored.probability.mean() == pytest.approx(
        scored.is_generous.mean(), abs=0.05
    )


def test_trip_models_learn_per_zone_effects_for_arbitrary_ids(spark):
    zone_outcomes = {
        10: (360, 1.0),
        4105: (1500, 3.0),
        2**40 + 10: (720, 1.0),
        None: (180, 3.0),
    }
    rows = [
        trip(
            at(f"2024-{month:02d}-{day:02d}"),
            seconds,
            pulocationid=zone,
            tip_amount=tip,
        )
        for zone, (seconds, tip) in zone_outcomes.items()
        for month, day in [
            (11, 1),
            *((month, day) for month in range(1, 11) for day in range(1, 29)),
        ]
    ]
    trips = stage_trips(raw(spark, rows))
    for _, actual, predicted in MODELS["predicted_minutes"](
        trips, zones(spark)
    ).collect():
        assert predicted == pytest.approx(actual, rel=0.15)
    for _, is_generous, probability in MODELS["probability"](
        trips, zones(spark)
    ).collect():
        assert probability == pytest.approx(float(is_generous), abs=0.2)


def test_trip_models_generalize_to_earlier_train_test_split(spark, medium_tables):
    trips = eager_checkpoint(
        inputs.load_staged_trips(spark, medium_tables).where(
            "pickup_datetime < timestamp_ntz'2024-11-01'"
        )
    )
    model_args = trips, inputs.zones(spark, medium_tables), at("2024-09-01")
    durations = predict_durations(*model_args).toArrow().to_pandas()
    baseline_error = (
        (durations.actual_minutes - durations.actual_minutes.median()).abs().median()
    )
    assert (
        durations.predicted_minutes - durations.actual_minutes
    ).abs().median() <= 0.5 * baseline_error
    mean_probabilities = (
        predict_generous_tips(*model_args)
        .toArrow()
        .to_pandas()
        .groupby("is_generous")
        .probability.mean()
    )
    assert mean_probabilities[True] > mean_probabilities[False] + 0.1


def test_forecast_beats_historical_mean_given_enough_trips(
    spark, data_dir, large_tables
):
    forecasts = queries.zone_demand_forecast(spark, data_dir).toArrow().to_pandas()
    query = f"""
        SELECT
            pickup_location_id,
            count(*) FILTER (month < '2024-12-01')
                / (DATE '2024-12-01' - min(min(pickup_datetime)::DATE) OVER ()) AS mean,
            count(*) FILTER (month = '2024-12-01')
        FROM ({render_spec("trips")})
        GROUP BY 1
        QUALIFY mean > 0 AND pickup_location_id IS NOT NULL"""
    per_zone = forecasts.groupby(
        ["location_id", "baseline_trips"], as_index=False
    ).actual_trips.sum()
    assert per_zone.to_numpy() == pytest.approx(
        np.array(sorted(fetch_sql_rows(query, data_dir)))
    )
    assert len(forecasts) == 31 * len(per_zone)
    forecast_error = np.linalg.norm(forecasts.forecast_trips - forecasts.actual_trips)
    baseline_error = np.linalg.norm(forecasts.baseline_trips - forecasts.actual_trips)
    assert forecast_error / baseline_error <= (
        0.97 if data_dir == large_tables else 1.05
    )


def test_tier_model_beats_last_tier_baseline_on_brier_score(spark, data_dir):
    predictions = queries.next_month_tier_model(spark, data_dir)
    query = f"""
        SELECT
            location_id,
            arg_max(demand_tier, month) FILTER (month < '2024-12-01') AS last_tier,
            max(demand_tier) FILTER (month = '2024-12-01')
        FROM ({render_spec("demand")})
        GROUP BY 1
        HAVING last_tier IS NOT NULL AND location_id IS NOT NULL"""
    assert sort_rows(
        predictions["location_id", "last_tier", "actual_tier"]
    ) == sort_rows(fetch_sql_rows(query, data_dir))
    labeled = predictions.dropna().toArrow().to_pandas()
    probabilities = labeled[["p_low", "p_medium", "p_high"]].to_numpy()
    baseline, actual = (
        labeled[[name]].to_numpy() == np.array(TIERS)
        for name in ("last_tier", "actual_tier")
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert ((probabilities - actual) ** 2).sum() < (baseline != actual).sum()


def assert_clusters_converged(clusters_df, data_dir: str) -> float:
    """Validate clusters against recomputed zone profiles and return the fraction of variance unexplained."""
    query = f"""
        SELECT pickup_location_id, hour(pickup_datetime) + 24 * (isodow(pickup_datetime) > 5)::INT
        FROM ({render_spec("trips")})
        WHERE pickup_location_id IS NOT NULL"""
    counts = pd.crosstab(*np.array(fetch_sql_rows(query, data_dir)).T)
    assignments = (
        clusters_df.toArrow().to_pandas().set_index("location_id").sort_index()
    )
    profiles = counts.div(assignments.trips, axis=0)
    totals = counts.groupby(assignments.cluster_id).sum()
    distances = pd.DataFrame(
        {
            cluster: ((profiles - row / row.sum()) ** 2).sum(axis=1)
            for cluster, row in totals.iterrows()
        }
    )
    assert list(assignments.trips) == list(counts.sum(axis=1))
    assert list(totals.index) == [
        members.index.min() for _, members in assignments.groupby("cluster_id")
    ]
    assert len(totals) == 5
    assert list(assignments.distance) == pytest.approx(
        [
            distances.at[zone, cluster]
            for zone, cluster in assignments.cluster_id.items()
        ]
    )
    assert list(assignments.distance) == pytest.approx(list(distances.min(axis=1)))
    distances_to_mean = ((profiles - counts.sum() / assignments.trips.sum()) ** 2).sum(
        axis=1
    )
    return (assignments.distance @ assignments.trips) / (
        distances_to_mean @ assignments.trips
    )


def test_clusters_explain_variance_in_hourly_profiles(spark, data_dir):
    assert (
        assert_clusters_converged(
            queries.zone_rhythm_clusters(spark, data_dir), data_dir
        )
        <= 0.85
    )


def test_clusters_converge_on_edge_case_trips(spark, tmp_path, either_size):
    source_dir = write_edge_case_tables(tmp_path)
    assert_clusters_converged(
        queries.zone_rhythm_clusters(spark, source_dir), source_dir
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark, either_size):
    pickups = [
        (4, "2024-01-08 08:00"),
        (2, "2024-01-09 08:10"),
        (2, "2024-01-10 08:20"),
        (3, "2024-01-13 08:00"),
    ]
    rows = [trip(pickup, pulocationid=zone) for zone, pickup in pickups]
    trips = stage_trips(raw(spark, [*rows, trip(pulocationid=None)]))
    assert sort_rows(cluster_zones(trips)) == [
        (2, 2, 2, 0.0),
        (3, 1, 3, 0.0),
        (4, 1, 2, 0.0),
    ]


@pytest.mark.parametrize("prediction", MODELS)
def test_predictions_ignore_held_out_outcomes_and_row_order(
    spark, tmp_path, prediction
):
    source_dir = write_edge_case_tables(tmp_path)
    trips = eager_checkpoint(inputs.load_staged_trips(spark, source_dir))
    zone_lookup = inputs.zones(spark, source_dir)
    is_held_out = expr("pickup_datetime >= timestamp_ntz'2024-12-01'")
    outcomes = {
        "tip_amount": col("tip_amount") * 0,
        "dropoff_datetime": expr("dropoff_datetime + INTERVAL 1 HOUR"),
    }
    if prediction in ("forecast_trips", "p_medium"):
        outcomes["pickup_location_id"] = lit(3)
    altered_trips = trips.withColumns(
        {
            name: when(is_held_out, value).otherwise(col(name))
            for name, value in outcomes.items()
        }
    )
    predicted = values(MODELS[prediction](trips, zone_lookup), prediction)
    assert predicted == values(
        MODELS[prediction](altered_trips.repartition(5), zone_lookup), prediction
    )
    assert predicted and np.isfinite(predicted).all() and min(predicted) >= 0


@pytest.mark.parametrize("prediction", ["predicted_minutes", "probability"])
def test_prediction_is_null_without_training_data(spark, prediction):
    assert values(
        MODELS[prediction](stage_trips(raw(spark, [trip("2024-11-01")])), zones(spark)),
        prediction,
    ) == [None]


def test_injected_anomalies_rank_first_with_expected_reason(spark, either_size):
    rng = random.Random(4)

    def make_trip(
        offset: int,
        miles: float = 2.5,
        pace: float = 4,
        fare_per_mile: float = 3,
        extras: float = 3,
    ) -> dict:
        miles *= rng.uniform(0.9, 1.1)
        fare = round(3 + fare_per_mile * miles, 2)
        start = at("2024-01-10 09:00") + timedelta(seconds=offset)
        seconds = 60 * miles * pace * rng.uniform(0.8, 1.2)
        return trip(
            start,
            seconds,
            trip_distance=miles,
            fare_amount=fare,
            total_amount=fare + extras,
        )

    rows = [make_trip(offset) for offset in range(100, 300)]
    rows += [
        make_trip(offset, miles=18) | {"dolocationid": 3} for offset in range(300, 500)
    ]
    rows += [make_trip(500) | {"vendorid": None, "total_amount": None}]
    injected = {
        "distance": make_trip(1, miles=18),
        "pace": make_trip(2, pace=0.2),
        "fare": make_trip(3, fare_per_mile=40),
        "charges": make_trip(4, extras=400),
    }
    anomalies = find_anomalous_trips(
        stage_trips(raw(spark, [*rows, *injected.values()])), zones(spark)
    )
    ranked = anomalies.orderBy(desc("anomaly_score")).collect()
    assert [row.anomaly_rank for row in ranked] == [1, 2, 3, 4]
    assert {row.main_reason: row.pickup_datetime for row in ranked} == {
        reason: row["tpep_pickup_datetime"] for reason, row in injected.items()
    }
