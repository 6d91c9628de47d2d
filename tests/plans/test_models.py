from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from starkiln.plans.models import demand, durations, network
from tests.feeds import ZONES, make_trip, write_feeds
from tests.helpers import feed

ROUTE_COLUMNS = ["pickup_location_id", "dropoff_location_id"]

on_realistic_trips = pytest.mark.parametrize("data_dir", ["medium_dir"], indirect=True)


def to_pandas(df, *index_columns):
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_columns)).sort_index() if index_columns else pdf


def filter_known_zones(gold, zone_ids):
    return gold[gold[ROUTE_COLUMNS].isin(zone_ids).all(axis=1)]


@on_realistic_trips
def test_duration_model_beats_median_pace_baseline_on_holdout_month(
    spark, data_dir, gold
):
    month = gold.pickup_year * 12 + gold.pickup_month
    training_trips = gold[month < month.max()]
    median_pace = (
        training_trips.trip_duration_mins / training_trips.trip_distance
    ).median()

    predictions = to_pandas(durations.trip_duration_model(spark, data_dir))

    assert len(predictions) == (month == month.max()).sum()
    mae = (predictions.predicted_mins - predictions.trip_duration_mins).abs().mean()
    assert (
        mae
        <= 0.8
        * (predictions.trip_distance * median_pace - predictions.trip_duration_mins)
        .abs()
        .mean()
    )


def test_edge_case_trips_get_positive_finite_predictions(spark, odd_dir):
    predictions = to_pandas(durations.trip_duration_model(spark, odd_dir))
    assert len(predictions) > 0
    assert predictions.predicted_mins.between(0, np.inf, inclusive="neither").all()


def test_duration_model_predicts_unseen_trips_without_target_leakage(spark, tmp_path):
    holdout_pickup = datetime(2024, 2, 1, 23)
    unseen_trips = [
        make_trip(holdout_pickup, seconds, trip_distance=4.0, pulocationid=None)
        for seconds in (60, 9000)
    ]
    data_dir = write_feeds(tmp_path, {"taxi_trips": [make_trip(), *unseen_trips]})

    predictions = to_pandas(durations.trip_duration_model(spark, data_dir))

    assert list(predictions.predicted_mins) == [pytest.approx(20, rel=0.01)] * 2


def test_duration_model_extrapolates_learned_pace_to_long_trips(spark, tmp_path):
    feeds = {
        "taxi_trips": [
            make_trip(),
            make_trip(datetime(2024, 2, 1), trip_distance=100.0),
        ]
    }
    predictions_df = durations.trip_duration_model(spark, write_feeds(tmp_path, feeds))
    assert predictions_df.first().predicted_mins == pytest.approx(500, rel=0.01)


def test_predictions_are_null_without_training_months(spark, tmp_path):
    predictions_df = durations.trip_duration_model(
        spark, write_feeds(tmp_path, {"taxi_trips": [make_trip()]})
    )
    assert [row.predicted_mins for row in predictions_df.collect()] == [None]


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir, gold, zone_ids):
    trips = gold[gold.pickup_location_id.isin(zone_ids)]
    counts = pd.crosstab(
        trips.pickup_location_id.astype("int64"), trips.pickup_datetime.dt.hour
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)

    clusters = to_pandas(demand.zone_demand_clusters(spark, data_dir), "location_id")

    centroids = profiles.groupby(clusters.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(clusters.cluster_no.unique()) == list(
        range(min(4, len(profiles.drop_duplicates())))
    )
    assert clusters.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert clusters.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    assigned_distances = distances[np.arange(len(clusters)), clusters.cluster_no]
    np.testing.assert_allclose(clusters.centre_distance, assigned_distances, atol=1e-9)
    np.testing.assert_allclose(assigned_distances, distances.min(axis=1), atol=1e-9)


@on_realistic_trips
def test_forecast_beats_last_week_baseline(spark, data_dir):
    forecasts = to_pandas(demand.zone_demand_forecast(spark, data_dir))

    def rmse(column):
        return np.sqrt(np.mean((forecasts[column] - forecasts.actual_trips) ** 2))

    assert rmse("forecast_trips") <= 0.9 * rmse("last_week_trips")
    assert forecasts.forecast_trips.sum() == pytest.approx(
        forecasts.actual_trips.sum(), rel=0.35
    )


def test_forecast_trains_on_all_trips_in_a_demand_spike(spark, tmp_path):
    daily_trips = [
        make_trip(datetime(2024, 1, 1, 8) + timedelta(days=n)) for n in range(35)
    ]
    feeds = {"taxi_trips": daily_trips + [daily_trips[10]] * 5000, "taxi_zones": ZONES}

    forecasts = to_pandas(
        demand.zone_demand_forecast(spark, write_feeds(tmp_path, feeds))
    )

    assert forecasts.forecast_trips.max() > 500


def test_forecast_includes_actual_and_last_week_counts(spark, data_dir, gold, zone_ids):
    trips = gold[gold.pickup_location_id.isin(zone_ids)]
    counts = trips.groupby(
        ["pickup_location_id", trips.pickup_datetime.dt.floor("h")]
    ).size()
    counts_by_zone_hour = counts.to_dict()
    week = timedelta(days=7)
    training_trips = trips[trips.pickup_date <= trips.pickup_date.max() - week]

    forecasts = demand.zone_demand_forecast(spark, data_dir).toArrow().to_pylist()

    assert len(forecasts) == 168 * training_trips.pickup_location_id.nunique()
    for zone, hour, actual, last_week, forecast in (row.values() for row in forecasts):
        assert actual == counts_by_zone_hour.get((zone, hour), 0)
        assert last_week == counts_by_zone_hour.get((zone, hour - week), 0)
        assert 0 <= forecast < np.inf


def test_zone_scores_match_exact_pagerank(spark, data_dir, gold, zone_ids):
    trips = filter_known_zones(gold, zone_ids)
    route_counts = pd.crosstab(trips.pickup_location_id, trips.dropoff_location_id)
    flows = route_counts.reindex(
        index=zone_ids, columns=zone_ids, fill_value=0
    ).to_numpy()
    num_zones = len(zone_ids)
    outflows = flows.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outflows > 0, flows / np.maximum(outflows, 1), 1 / num_zones
    )
    expected = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix.T,
        np.full(num_zones, 0.15 / num_zones),
    )

    actual = to_pandas(network.zone_flow_rank(spark, data_dir), "location_id")

    assert list(actual.trips_out) == list(flows.sum(axis=1))
    assert list(actual.trips_in) == list(flows.sum(axis=0))
    np.testing.assert_allclose(actual.score, expected, rtol=1e-7)


def test_fastest_paths_match_floyd_warshall(spark, data_dir, gold, zone_ids):
    routes = (
        filter_known_zones(gold, zone_ids).groupby(ROUTE_COLUMNS).trip_duration_mins
    )
    medians = routes.quantile(0.5, interpolation="lower")[routes.size() >= 3]
    direct_costs = (
        (100 * medians)
        .round()
        .unstack()
        .reindex(index=zone_ids, columns=zone_ids)
        .to_numpy()
    )
    costs = direct_costs.copy()
    costs[np.isnan(costs)] = np.inf
    hops = np.ones_like(costs)
    for via in range(len(zone_ids)):
        via_costs = costs[:, [via]] + costs[[via]]
        via_hops = hops[:, [via]] + hops[[via]]
        is_better = (via_costs < costs) | ((via_costs == costs) & (via_hops < hops))
        costs, hops = np.where(is_better, via_costs, costs), np.where(
            is_better, via_hops, hops
        )

    actual = (
        network.zone_fastest_paths(spark, data_dir).fillna({"direct_mins": 0}).collect()
    )

    assert {
        (src, dst): (100 * mins, n, 100 * direct_mins)
        for src, dst, mins, n, direct_mins in actual
    } == {
        (zone_ids[src], zone_ids[dst]): (
            costs[src, dst],
            hops[src, dst],
            np.nan_to_num(direct_costs[src, dst]),
        )
        for src, dst in np.argwhere(np.isfinite(costs))
        if src != dst
    }
