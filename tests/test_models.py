"""Evaluate models against baselines on held-out data and check for leakage of future data."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from civiscope.catalog import JOBS
from tests import brute_force, odd_city
from tests.support import (
    DAY,
    HOUR,
    MAY_1_MS,
    MINUTE,
    SECOND,
    assert_same_rows,
    make_fix,
    make_meter_reading,
    offset_to_datetime,
    query,
    to_records,
    write_tables,
)


def run_job(spark, job, data_dir) -> pd.DataFrame:
    return pd.DataFrame(to_records(JOBS[job](spark, data_dir)))


def query_ground_truth(data_dir, sql) -> pd.DataFrame:
    return pd.DataFrame(query(data_dir, sql))


def join_with_ground_truth(result, ground_truth, join_key, actual_col) -> pd.DataFrame:
    """Join results to the ground truth, asserting that join keys and actual values match."""
    joined = result.merge(
        ground_truth, on=join_key, suffixes=("", "_true"), validate="one_to_one"
    )
    assert len(joined) == len(result) == len(ground_truth) > 0
    np.testing.assert_allclose(
        joined[actual_col].astype(float), joined[f"{actual_col}_true"].astype(float)
    )
    return joined


def error(df, predicted_col, actual_col) -> float:
    return (df[predicted_col] - df[actual_col]).abs().sum()


def test_zone_aqi_forecast(spark, medium_dir):
    truth_sql = """WITH hours AS (
            SELECT zone_id, date_trunc('hour', event_time) AS hour_start, avg(aqi) AS actual_aqi
            FROM _valid_air GROUP BY ALL)
        SELECT *, avg(actual_aqi) FILTER (hour_start < '2025-05-01')
                      OVER (PARTITION BY zone_id) AS baseline
        FROM hours
        QUALIFY hour_start >= '2025-05-01' AND baseline IS NOT NULL AND hour_start - INTERVAL 1 HOUR
            = lag(hour_start) OVER (PARTITION BY zone_id ORDER BY hour_start)"""
    result = run_job(spark, "zone_aqi_forecast", medium_dir)
    joined = join_with_ground_truth(
        result,
        query_ground_truth(medium_dir, truth_sql),
        ["zone_id", "hour_start"],
        "actual_aqi",
    )
    assert joined.predicted_aqi.between(0, 500).all()
    baseline_error = error(joined, "baseline", "actual_aqi")
    assert error(joined, "predicted_aqi", "actual_aqi") <= 0.75 * baseline_error


def test_pm25_imputation(spark, medium_dir):
    truth_sql = f"""SELECT msg_id, if(isfinite(pm25), pm25, NULL) AS actual_pm25,
            avg(actual_pm25) FILTER (event_ms < {MAY_1_MS}) OVER () AS baseline
        FROM air_quality WHERE event_ms IS NOT NULL AND isfinite(pm10) AND isfinite(no2)
        QUALIFY actual_pm25 IS NULL OR event_ms >= {MAY_1_MS}"""
    result = run_job(spark, "pm25_imputation", medium_dir)
    joined = join_with_ground_truth(
        result, query_ground_truth(medium_dir, truth_sql), "msg_id", "actual_pm25"
    )
    assert (
        np.isfinite(joined.estimated_pm25).all() and (joined.estimated_pm25 >= 0).all()
    )
    baseline_error = error(joined, "baseline", "actual_pm25")
    assert error(joined, "estimated_pm25", "actual_pm25") <= 0.6 * baseline_error


def test_congestion_risk(spark, medium_dir):
    truth_sql = """WITH hours AS (
            SELECT junction_id, date_trunc('hour', event_time) AS hour_start,
                   max(avg_wait_sec) > 180 AS congested
            FROM _valid_traffic GROUP BY ALL)
        SELECT * FROM hours
        QUALIFY hour_start >= '2025-05-01' AND hour_start - INTERVAL 1 HOUR
            = lag(hour_start) OVER (PARTITION BY junction_id ORDER BY hour_start)"""
    result = run_job(spark, "congestion_risk_model", medium_dir)
    joined = join_with_ground_truth(
        result,
        query_ground_truth(medium_dir, truth_sql),
        ["junction_id", "hour_start"],
        "congested",
    )
    assert joined.risk.between(0, 1).all()
    positive_scores = joined.risk[joined.congested].to_numpy()
    negative_scores = joined.risk[~joined.congested].to_numpy()
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.65


def test_ward_load_forecast(spark, medium_dir):
    truth_sql = """WITH hours AS (
            SELECT ward_id, date_trunc('hour', event_time) AS hour_start, sum(usage_kwh) AS kwh
            FROM _meter_usage GROUP BY ALL
        ), past AS (SELECT * FROM hours WHERE hour_start < '2025-05-01'), horizon AS (
            SELECT ward_id, TIMESTAMP '2025-05-01' + to_hours(unnest(range(48))) AS hour_start
            FROM past GROUP BY ward_id HAVING count(*) >= 24)
        SELECT ward_id, hour_start, kwh AS actual_kwh, coalesce((
            SELECT avg(past.kwh) FROM past WHERE past.ward_id = horizon.ward_id
            AND hour(past.hour_start) = hour(horizon.hour_start)), 0) AS baseline
        FROM horizon LEFT JOIN hours USING (ward_id, hour_start)"""
    result = run_job(spark, "ward_load_forecast", medium_dir)
    joined = join_with_ground_truth(
        result,
        query_ground_truth(medium_dir, truth_sql),
        ["ward_id", "hour_start"],
        "actual_kwh",
    )
    assert np.isfinite(joined.forecast_kwh).all() and (joined.forecast_kwh >= 0).all()
    assert error(joined, "forecast_kwh", "actual_kwh") <= 1.15 * error(
        joined, "baseline", "actual_kwh"
    )


def test_bus_eta(spark, medium_dir):
    truth_sql = f"""SELECT fix.msg_id, reached.event_ms - fix.event_ms AS actual_ms,
            median(actual_ms) FILTER (fix.event_ms < {MAY_1_MS + DAY}) OVER () AS baseline
        FROM (SELECT * FROM _terminal_fixes WHERE NOT at_terminal) AS fix
        ASOF JOIN (SELECT * FROM _terminal_fixes WHERE at_terminal) AS reached
            ON fix.bus_id = reached.bus_id AND fix.route_id = reached.route_id
            AND fix.event_ms < reached.event_ms
        WHERE actual_ms <= {HOUR}
        QUALIFY fix.event_ms >= {MAY_1_MS + DAY}"""
    result = run_job(spark, "bus_eta_model", medium_dir)
    joined = join_with_ground_truth(
        result, query_ground_truth(medium_dir, truth_sql), "msg_id", "actual_ms"
    )
    assert joined.predicted_ms.between(0, HOUR).all()
    assert error(joined, "predicted_ms", "actual_ms") <= 0.7 * error(
        joined, "baseline", "actual_ms"
    )


def test_load_profile_clusters(spark, medium_dir):
    usage = query_ground_truth(
        medium_dir, "SELECT *, hour(event_time) AS hour_of_day FROM _meter_usage"
    )
    hourly_usage = usage.pivot_table(
        "usage_kwh", "meter_id", "hour_of_day", "sum"
    ).dropna()
    totals = hourly_usage.sum(axis=1)[lambda kwh: kwh > 0]
    profiles = hourly_usage.div(totals, axis=0).dropna()
    result = (
        run_job(spark, "load_profile_clusters", medium_dir)
        .set_index("meter_id")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index)
    assert set(result.cluster) == {0, 1, 2, 3}
    np.testing.assert_allclose(result.total_kwh, totals)

    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), result.cluster]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_clustering_handles_fewer_meters_than_clusters(spark, tmp_path):
    readings = [make_meter_reading(hour * HOUR, float(hour)) for hour in range(25)]
    result = run_job(
        spark, "load_profile_clusters", write_tables(tmp_path, meter_readings=readings)
    )
    assert result.values.tolist() == [["M-1", 24.0, 0, 0.0]]


@pytest.mark.parametrize(
    ("job", "table", "changes", "since_ms", "columns"),
    [
        (
            "zone_aqi_forecast",
            "air_quality",
            {"aqi": 7},
            9 * HOUR,
            ["zone_id", "predicted_aqi"],
        ),
        (
            "congestion_risk_model",
            "traffic_signals",
            {"avg_wait_sec": 7},
            9 * HOUR,
            ["risk"],
        ),
        (
            "ward_load_forecast",
            "meter_readings",
            {"kwh_reading": 7.0},
            0,
            ["forecast_kwh"],
        ),
    ],
)
def test_future_readings_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, table, changes, since_ms, columns
):
    def get_predictions(data_dir):
        result = run_job(spark, job, data_dir)
        assert np.isfinite(result[columns[-1]]).all()
        early_predictions = result[result.hour_start <= offset_to_datetime(9 * HOUR)]
        return early_predictions[["hour_start", *columns]].to_dict("records")

    def is_valid_future_reading(row):
        is_in_range = all(
            row[name] is not None and 0 <= row[name] <= 500 for name in changes
        )
        return is_in_range and (row["event_ms"] or 0) >= MAY_1_MS + since_ms

    perturbed_rows = [
        row | changes if is_valid_future_reading(row) else row
        for row in odd_city.generate_tables()[table]
    ]
    expected = get_predictions(odd_dir)
    assert expected
    assert_same_rows(
        get_predictions(write_tables(tmp_path, **{table: perturbed_rows})), expected
    )


def test_pm25_after_cutoff_does_not_leak_into_estimates(spark, odd_dir, tmp_path):
    def get_estimates(data_dir):
        return to_records(JOBS["pm25_imputation"](spark, data_dir).drop("actual_pm25"))

    readings = odd_city.generate_tables()["air_quality"]
    perturbed_rows = [
        row | {"pm25": 7.0} if (row["event_ms"] or 0) >= MAY_1_MS else row
        for row in readings
    ]
    expected = get_estimates(odd_dir)
    assert expected
    assert_same_rows(
        get_estimates(write_tables(tmp_path, air_quality=perturbed_rows)), expected
    )


def test_future_trips_do_not_leak_into_eta_predictions(spark, medium_dir, tmp_path):
    cutoff_ms = MAY_1_MS + DAY + 14 * HOUR
    fixes = query(medium_dir, "SELECT * FROM bus_gps WHERE event_ms IS NOT NULL")
    pre_cutoff_ids = [row["msg_id"] for row in fixes if row["event_ms"] < cutoff_ms]
    perturbed_fixes = [
        row | {"event_ms": min(row["event_ms"], (row["event_ms"] + cutoff_ms) // 2)}
        for row in fixes
    ]
    geofences = query(medium_dir, "SELECT * FROM route_fences")
    perturbed_dir = write_tables(
        tmp_path, bus_gps=perturbed_fixes, route_fences=geofences
    )
    before, after = (
        run_job(spark, "bus_eta_model", data_dir)
        for data_dir in (medium_dir, perturbed_dir)
    )
    joined = before.merge(after, on="msg_id")
    assert (joined.actual_ms_x != joined.actual_ms_y).any()
    joined = joined[joined.msg_id.isin(pre_cutoff_ids)]
    assert len(joined) and (joined.predicted_ms_x == joined.predicted_ms_y).all()


def test_route_shapes_are_complete_without_stops_or_with_gps_gaps(spark, tmp_path):
    def make_trip(route_id, step_m, missing_steps=()):
        steps = (step for step in range(120) if step not in missing_steps)
        return [
            make_fix(route_id, step * 20 * SECOND, step * step_m, route_id=route_id)
            for step in steps
        ]

    layover = [
        make_fix("gap", -step * 20 * SECOND, route_id="gap", speed_kmh=0.0)
        for step in (1, 2)
    ]
    outlier = make_fix("sparse", HOUR, north_m=90_000, route_id="sparse")
    fixes = [*make_trip("no halt", 50), *layover, *make_trip("gap", 50, range(40, 47))]
    data_dir = write_tables(
        tmp_path, bus_gps=[*fixes, *make_trip("sparse", 150), outlier]
    )
    shapes = run_job(spark, "route_shape_inference", data_dir).sort_values("point_no")
    for route_id, length_m, coverage in [
        ("no halt", 5950, 1),
        ("gap", 5950, 1),
        ("sparse", 17850, 0.99),
    ]:
        shape = shapes[shapes.route_id == route_id]
        assert shape.lat.is_monotonic_increasing
        assert shape.along_m.min() < 250 and abs(shape.along_m.max() - length_m) < 350
        assert set(shape.covered_share.round(2)) == {coverage}


def test_route_shape_follows_street_and_detects_stops(spark, tmp_path):
    stops_m = [0, 1_000, 2_200, 3_000]
    outbound_m = [0] * 8
    for position_m in range(0, 3_001, 100):
        outbound_m += [position_m] * (3 if position_m in stops_m else 1)
    fixes = [
        make_fix(f"B-{bus}", bus * 7 * MINUTE + step * 20 * SECOND, position_m)
        | {"speed_kmh": 0.0 if position_m in stops_m else 18.0}
        for bus in range(3)
        for step, position_m in enumerate((outbound_m + outbound_m[::-1]) * 2)
    ]
    shape = run_job(
        spark, "route_shape_inference", write_tables(tmp_path, bus_gps=fixes)
    )
    shape = shape.sort_values("point_no")
    points = shape.to_dict("records")
    north_m = np.round(
        [brute_force.great_circle_distance_m(fixes[0], point) for point in points], 6
    )
    assert list(shape.point_no) == list(range(1, len(shape) + 1))
    assert 0 < np.diff(north_m).min() and np.diff(north_m).max() <= 500
    np.testing.assert_allclose(shape.along_m, north_m, atol=120)
    np.testing.assert_allclose(north_m[shape.stop_no.notna()], stops_m, atol=1)
    assert list(shape.stop_no.dropna()) == [1, 2, 3, 4]
    assert not shape.is_scheduled.any() and not shape.has_corridor.any()


def test_route_shape_traverses_loop_in_one_direction(spark, tmp_path):
    lap_degrees = [0] * 6 + list(range(0, 360, 6))
    fixes = [
        make_fix("B-1", step * 20 * SECOND, speed_kmh=18.0 if degrees else 0.0)
        | {
            "lat": 0.01 * np.sin(np.radians(degrees)),
            "lon": 0.01 * np.cos(np.radians(degrees)),
        }
        for step, degrees in enumerate(lap_degrees * 3)
    ]
    shape = run_job(
        spark, "route_shape_inference", write_tables(tmp_path, bus_gps=fixes)
    )
    shape = shape.sort_values("point_no")
    bearings = np.degrees(np.arctan2(shape.lat, shape.lon)) % 360
    assert (np.diff(bearings) > 0).all() and bearings.max() > 340


def test_route_shapes_cover_fixes_without_backtracking(spark, medium_dir):
    def project_to_plane(df):
        return 111_195 * (df.lon * np.cos(np.radians(fixes.lat.median())) + 1j * df.lat)

    fixes = pd.DataFrame(brute_force.read_valid_fixes(medium_dir))
    shapes = run_job(spark, "route_shape_inference", medium_dir).sort_values("point_no")
    well_sampled_routes = [
        group for _, group in fixes.groupby("route_id") if len(group) >= 500
    ]
    assert well_sampled_routes
    for route_fixes in well_sampled_routes:
        path = project_to_plane(
            shapes[shapes.route_id == route_fixes.route_id.iat[0]]
        ).to_numpy()
        segments = np.diff(path)
        assert np.abs(np.angle(segments[1:] / segments[:-1], deg=True)).max() < 135
        distances_m = [
            min(
                brute_force.distance_to_segment(point, *segment)
                for segment in pairwise(path)
            )
            for point in project_to_plane(route_fixes)
        ]
        assert np.quantile(distances_m, 0.9) < 100
