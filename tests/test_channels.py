"""Held channel values over several chunks of time against a plain loop; the engine map's bins."""

import datetime as dt
import random

from paddock import schemas
from paddock.operators.channels import engine_map, hold_channel_values
from tests.frames import assert_same_rows


def at(seconds):
    return dt.datetime(2024, 5, 1) + dt.timedelta(seconds=seconds)


def test_held_over_pauses_and_chunks(spark):
    # Made-up readings of two sessions with a long pause, null entries and conflicting rows.
    rng, rows = random.Random(9), []
    for session in ("a", "b"):
        for i in [*range(60), *range(500, 560)]:
            for name, every in (("fast", 1), ("slow", 7), ("rare", 90), ("empty", 3)):
                if i % every == 0:
                    value = None if name == "empty" or rng.random() < 0.2 else rng.choice([1.0, 2.0, float("nan")])
                    rows += [(at(i), session, name, value)] * rng.choice([1, 1, 2])
                    rows += [(at(i), session, name, 9.0)] * (rng.random() < 0.1)
    rng.shuffle(rows)
    cells = {}
    for ts, session, name, value in rows:
        cells.setdefault((session, ts), {}).setdefault(name, set()).add(repr(value))
    expected, held = [], {}
    for (session, ts), channels in sorted(cells.items()):
        for name, values in channels.items():
            if len(values) == 1 and values != {"None"}:
                held[session, name] = float(next(iter(values))), ts
        expected += [(s, name, ts, *entry) for (s, name), entry in held.items() if s == session]
    readings = spark.createDataFrame(rows, schemas.SENSOR_READINGS)
    for chunk in (10_000_000, 3_600_000_000):
        assert_same_rows(hold_channel_values(readings, chunk).collect(), expected)
    assert hold_channel_values(readings.limit(0)).count() == 0


def test_held_values_are_not_shuffled(spark):
    """Readings are dealt out by session and chunk; after the held values are made, nothing moves them."""
    readings = spark.createDataFrame([(at(0), "a", "fast", 1.0)], schemas.SENSOR_READINGS)
    plan = hold_channel_values(readings)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan.splitlines()[0]
    assert "Join" not in plan


def test_rows_without_a_session_time_or_channel(spark):
    rows = [(at(0), "a", "fast", 1.0), (at(1), "a", None, 5.0), (None, "a", "fast", 2.0), (at(2), None, "fast", 3.0)]
    held = hold_channel_values(spark.createDataFrame(rows, schemas.SENSOR_READINGS))
    assert_same_rows(held.collect(), [("a", "fast", at(0), 1.0, at(0)), ("a", "fast", at(1), 1.0, at(0))])


def test_engine_map_bins(spark):
    rows = []

    def sample(second, speed, throttle, mixture, session="a"):
        for name, value in (("Crank Speed", speed), ("Throttle Pos", throttle), ("Lambda 1", mixture)):
            rows.append((at(second), session, name, value))

    sample(0, 500.0, 0.0, 0.9)
    sample(1, 999.9, 9.9, 1.1)
    sample(2, 499.9, -0.1, 1.0)
    sample(3, 600.0, 5.0, float("inf"))
    sample(4, 600.0, 5.0, None)
    sample(5, 600.0, 5.0, 1.0)
    rows.append((at(5), "a", "Throttle Pos", 6.0))  # two values at one instant: no sample
    sample(6, 600.0, 5.0, 1.0)
    rows += [rows[-1], (at(6), "a", "Lambda 1", None)]
    sample(7, 600.0, 5.0, 1.0, "unknown")
    sample(8, 600.0, 5.0, 1.3)
    rows.append(rows[-1])  # a repeated row counts once
    readings = spark.createDataFrame(rows, schemas.SENSOR_READINGS)
    sessions = spark.createDataFrame([("a", None)], "session_id string, vehicle string")
    assert_same_rows(
        engine_map(readings, sessions).collect(),
        [(None, 500, 0, 3, 1.1, 0.9, 1.3), (None, 0, -10, 1, 1.0, 1.0, 1.0)],
    )
