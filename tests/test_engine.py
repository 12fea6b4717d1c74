"""Dangerous stretches, engine hours and lap losses on small made-up sessions."""

import datetime as dt

from paddock import schemas
from paddock.operators.channels import condition_episodes, engine_hours
from paddock.operators.laps import lap_channel_compare, lap_time_loss
from tests.frames import assert_same_rows

SESSIONS = "session_id string, vehicle string, racer string, started_at timestamp, segment_times string"


def at(seconds):
    return dt.datetime(2024, 5, 1, 9, 59, 50) + dt.timedelta(seconds=seconds)


def frames(spark, rows):
    sensors = [("Crank Speed", None, None, "float", 0.0, 9000.0), ("GPS Speed", None, None, "float", 0.0, 300.0)]
    sensors = spark.createDataFrame(sensors, "sensor_name string, description string, unit string, data_type string, min_range double, max_range double")
    return spark.createDataFrame(rows, schemas.SENSOR_READINGS), sensors


def test_episodes_across_the_hour(spark):
    rows = [(at(i), "a", "Crank Speed", 5000.0 + i) for i in range(20)]
    rows += [(at(i), "a", "Oil Press", 1.0 if i not in (5, 6) else 2.0) for i in range(18)]
    rows += [(at(30), "a", "Crank Speed", 6000.0), (at(30), "a", "Oil Press", float("-inf"))]
    rows += [(at(31), "a", "Crank Speed", float("nan")), (at(31), "a", "Oil Press", 1.0)]
    readings, _ = frames(spark, rows)
    expected = [
        ("a", at(0), at(4), 5, {"Crank Speed": 5004.0, "Oil Press": 1.0}),
        ("a", at(7), at(18), 12, {"Crank Speed": 5018.0, "Oil Press": 1.0}),
        ("a", at(30), at(30), 1, {"Crank Speed": 6000.0, "Oil Press": float("-inf")}),
    ]
    assert_same_rows(condition_episodes(readings).collect(), expected)
    turned = (("Crank Speed", "above", 4000.0), ("Oil Press", "below", 1.5))
    assert_same_rows(condition_episodes(readings, turned).collect(), expected)
    assert condition_episodes(readings.limit(0)).count() == 0


def test_engine_hours_leave_out_pauses(spark):
    rows = [(at(i), "b", "Crank Speed", 6000.0) for i in range(15)]
    rows += [(at(15), "b", "Crank Speed", 9600.0), (at(16), "b", "Crank Speed", 0.0), (at(17), "b", "Crank Speed", 600.0)]
    rows += [(at(100), "b", "Crank Speed", 600.0), rows[0], (at(0), "a", "Crank Speed", 60.0), (at(1), "a", "Crank Speed", 60.0)]
    rows += [(at(0.5), "a", "Crank Speed", 1.0), (at(0.5), "a", "Crank Speed", None), (at(0), "c", "Crank Speed", float("inf"))]
    readings, sensors = frames(spark, rows)
    sessions = spark.createDataFrame([(s, None, None, at(0), None) for s in "abc"], SESSIONS)
    expected = [("a", 1.0, 1.0, 0.0, 1.0, 1.0), ("b", 16.0, 1660.0, 1.0, 17.0, 1661.0)]
    got = engine_hours(readings, sessions, sensors).drop("vehicle", "started_at")
    assert_same_rows(got.collect(), expected)
    assert {row.overspeed_s for row in engine_hours(readings, sessions, sensors.limit(0)).collect()} == {None}


def test_laps(spark):
    # Lap 1 at 36 km/h, lap 2 at 72 km/h, lap 3 listed as the shortest but cut short.
    rows = [(at(i), "a", "GPS Speed", 36.1 if i < 10 else 72.1) for i in range(18)]
    rows += [(at(3), "a", "GPS Speed", 999.0), (at(0), "b", "GPS Speed", 1.0), (at(0), "c", "GPS Speed", 1.0)]
    readings, sensors = frames(spark, rows)
    times = {"a": "0:10.0,0:07.0,0:05.0", "b": "0:01.5", "c": "0:10.0,box"}
    sessions = spark.createDataFrame([(s, None, f"racer {s}", at(0), t) for s, t in times.items()], SESSIONS)
    losses = {(r.session_id, r.lap, r.distance_m): r.loss_s for r in lap_time_loss(sessions, readings, sensors).collect()}
    assert {key[:2] for key in losses} == {("a", 1), ("a", 2), ("a", 3), ("b", 1)}
    assert max(key[2] for key in losses if key[1] == 1) == 90
    assert abs(losses["a", 1, 90] - (90 * 3.6 / 36.1 - 90 * 3.6 / 72.1)) < 1e-9
    assert all(loss == 0 for (_, lap, _), loss in losses.items() if lap == 2)
    compared = {(r.lap, r.racer_a, r.racer_b): (r.n_a, r.n_b) for r in lap_channel_compare(sessions, readings).collect()}
    assert compared == {(1, "racer a", "racer b"): (11, 1), (2, "racer a", "racer b"): (7, 0), (3, "racer a", "racer b"): (1, 0)}
    assert lap_channel_compare(sessions, readings, "c", "b").select("n_a", "n_b").collect() == [(0, 1)]
