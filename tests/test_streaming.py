"""Streams over arriving reading files end where the batch operators are.

The readings are made up for the test: three channels over two sessions, with
a late file that adds rows to seconds already rolled up, repeated rows, a
null and a NaN value, and out-of-range values.
"""

import datetime as dt

import pytest

from paddock import schemas
from paddock.operators import quality, views
from paddock.session import fresh_dir
from paddock.streaming import readings as streams
from tests.frames import assert_same_rows

T0 = dt.datetime(2024, 5, 1, 23, 59, 58)


def _ts(ms):
    return T0 + dt.timedelta(milliseconds=ms)


BATCHES = [
    [(_ts(i * 250), "S1", "Speed", float(i)) for i in range(12)]
    + [(_ts(i * 500), "S1", "Oil Temp", 90.0 + i) for i in range(6)],
    [(_ts(i * 250), "S2", "Speed", 500.0 if i == 3 else float(i)) for i in range(8)]
    + [(_ts(100), "S2", "Speed", None), (_ts(100), "S2", "Speed", float("nan"))],
    # Late rows for seconds of the first file, and an exact repeat.
    [(_ts(10), "S1", "Speed", -5.0), (_ts(0), "S1", "Speed", 0.0), (_ts(1200), "S1", "Gear", 3.0)],
]


@pytest.fixture(scope="module")
def landing(spark):
    folder = fresh_dir(spark, "arrivals")
    for rows in BATCHES:
        spark.createDataFrame(rows, schemas.SENSOR_READINGS).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _stream(spark, folder):
    return spark.readStream.schema(schemas.SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(folder)


def _all(spark, folder):
    return spark.read.schema(schemas.SENSOR_READINGS).parquet(folder)


def test_rollup_stream_equals_batch_rollup(spark, landing):
    root = fresh_dir(spark, "rollup")
    streams.rollup_1hz_stream(_stream(spark, landing), root).awaitTermination()
    assert_same_rows(streams.read_rollup(spark, root).collect(), views.rollup_1hz(_all(spark, landing)).collect())


def test_stats_stream_survives_restart(spark):
    """Files that arrive after a stop add to what came before; a restart without new ones changes nothing."""
    root, folder = fresh_dir(spark, "stats"), fresh_dir(spark, "arrivals")
    for rows in (*BATCHES, None):
        if rows:
            spark.createDataFrame(rows, schemas.SENSOR_READINGS).coalesce(1).write.mode("append").parquet(folder)
        streams.session_stats_stream(_stream(spark, folder), root).awaitTermination()
        expected = views.session_sensor_stats(_all(spark, folder))
        assert_same_rows(streams.read_stats(spark, root).collect(), expected.collect())


def test_a_micro_batch_written_twice_counts_once(spark, landing):
    root = fresh_dir(spark, "stats")
    streams.session_stats_stream(_stream(spark, landing), root).awaitTermination()
    expected = streams.read_stats(spark, root).collect()
    written = spark.read.parquet(f"{root}/changes")
    last = written.where("epoch = 2").collect()
    spark.createDataFrame(last, written.schema).write.mode("append").parquet(f"{root}/changes")
    assert_same_rows(streams.read_stats(spark, root).collect(), expected)


def test_alert_stream_equals_batch_check(spark, landing):
    root = fresh_dir(spark, "alerts")
    sensors = spark.createDataFrame(
        [("Speed", "", "float", "km/h", 0.0, 400.0), ("Oil Temp", "", "float", "°C", 0.0, 150.0)],
        schemas.SENSORS,
    )
    streams.out_of_range_alerts_stream(_stream(spark, landing), sensors, f"{root}/a", f"{root}/c").awaitTermination()
    got = spark.read.parquet(f"{root}/a").select("session_id", "sensor_name", "ts", "value", "min_range", "max_range")
    expected = quality.out_of_range_readings(_all(spark, landing), sensors)
    assert_same_rows(got.collect(), expected.collect())
    assert sorted(r["value"] for r in got.collect()) == [-5.0, 500.0]
