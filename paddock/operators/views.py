"""The warehouse's six views: catalog, feeds, statistics, rollup, channels.

Each takes and returns DataFrames. The sensor registry is a small dimension
(one row per channel type, independent of data volume) and is broadcast
behind a row-count check; `sessions` grows with the data, so its join is left
to the planner (broadcast when small, shuffle with AQE skew handling when not).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.joins import bounded_broadcast
from paddock.functions.timefmt import seconds_between

CATALOG_COLUMNS = [
    "session_id", "source_file", "vehicle", "racer", "championship", "session_name",
    "started_at", "duration_s", "sample_rate_hz", "reading_count", "loaded_at",
]
FEED_COLUMNS = [
    "session_id", "sensor_name", "unit", "ts", "t_seconds",
    "value", "avg_value", "min_value", "max_value",
]
STAT_COLUMNS = ["session_id", "sensor_name", "n", "avg_value", "min_value", "max_value"]
ROLLUP_COLUMNS = ["session_id", "sensor_name", "bucket", "avg_value", "min_value", "max_value"]
CHANNEL_COLUMNS = [
    "session_id", "sensor_name", "description", "unit", "data_type", "min_range", "max_range",
    "n", "avg_value", "min_value", "max_value", "has_signal",
]


def session_catalog(sessions: DataFrame, log: DataFrame) -> DataFrame:
    """Sessions with their load lineage; one row per log row, nulls when never logged."""
    s = sessions.select(*CATALOG_COLUMNS[:9])
    lg = log.select("session_id", "reading_count", "loaded_at")
    return s.join(lg, "session_id", "left").select(*CATALOG_COLUMNS)


def _session_starts(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_id", "started_at")


def _registry_units(sensors: DataFrame) -> DataFrame:
    return bounded_broadcast(sensors.select("sensor_name", "unit"))


def readings_enriched(readings: DataFrame, sessions: DataFrame, sensors: DataFrame) -> DataFrame:
    """Raw feed: registered readings of stored sessions with unit and elapsed seconds."""
    joined = readings.join(_session_starts(sessions), "session_id").join(
        _registry_units(sensors), "sensor_name"
    )
    return joined.select(
        "session_id",
        "sensor_name",
        "unit",
        "ts",
        seconds_between(F.col("ts"), F.col("started_at")).alias("t_seconds"),
        F.col("value"),
        F.col("value").alias("avg_value"),
        F.col("value").alias("min_value"),
        F.col("value").alias("max_value"),
    )


def value_stats(value: str = "value") -> list:
    """Mean, minimum and maximum over non-null values.

    Spark orders NaN above every number, so max is NaN when any value is NaN
    and min only when all are; sums involving NaN, or both infinities, are NaN.
    """
    v = F.col(value)
    return [F.avg(v).alias("avg_value"), F.min(v).alias("min_value"), F.max(v).alias("max_value")]


def session_sensor_stats(readings: DataFrame) -> DataFrame:
    """Row count (nulls and repeats included), mean, min and max per session and channel."""
    return readings.groupBy("session_id", "sensor_name").agg(
        F.count(F.lit(1)).alias("n"), *value_stats()
    )


def rollup_1hz(readings: DataFrame) -> DataFrame:
    """One row per session, channel and UTC second with readings: mean, min, max."""
    return (
        readings.withColumn("bucket", F.date_trunc("second", "ts"))
        .groupBy("session_id", "sensor_name", "bucket")
        .agg(*value_stats())
        .select(*ROLLUP_COLUMNS)
    )


def rollup_1hz_enriched(rollup: DataFrame, sessions: DataFrame, sensors: DataFrame) -> DataFrame:
    """1 Hz feed: rollup rows in the raw feed's columns (ts is the bucket, value the mean)."""
    joined = rollup.join(_session_starts(sessions), "session_id").join(
        _registry_units(sensors), "sensor_name"
    )
    return joined.select(
        "session_id",
        "sensor_name",
        "unit",
        F.col("bucket").alias("ts"),
        seconds_between(F.col("bucket"), F.col("started_at")).alias("t_seconds"),
        F.col("avg_value").alias("value"),
        "avg_value",
        "min_value",
        "max_value",
    )


def has_signal(min_value: str = "min_value", max_value: str = "max_value"):
    """False only when a channel read exactly zero throughout (min = max = 0)."""
    return ~((F.col(min_value) == 0) & (F.col(max_value) == 0))


def session_channels(stats: DataFrame, sensors: DataFrame) -> DataFrame:
    """Statistics of registered channels with their spec and the dead-channel flag."""
    spec = bounded_broadcast(
        sensors.select("sensor_name", "description", "unit", "data_type", "min_range", "max_range")
    )
    return (
        stats.join(spec, "sensor_name")
        .withColumn("has_signal", has_signal())
        .select(*CHANNEL_COLUMNS)
    )


def register_views(spark, tables_dir: str) -> list[str]:
    """Register the stored tables and the six views as Spark SQL temporary views.

    The views stay lazy DataFrames, so a query such as
    `SELECT * FROM session_channels WHERE session_id = ...` is planned by
    Catalyst across the view definitions (filters reach the Parquet scans).
    Returns the registered names.
    """
    from paddock.schemas import TABLES
    from paddock.sources.tables import read_table

    t = {name: read_table(spark, tables_dir, name) for name in TABLES if name != "later_exports"}
    return name_views(t, rollup_1hz(t["sensor_readings"]))


def name_views(t: dict[str, DataFrame], rollup: DataFrame) -> list[str]:
    """Register tables, a 1 Hz rollup of theirs and the views over both; returns the names."""
    stats = session_sensor_stats(t["sensor_readings"])
    frames = {
        **t,
        "session_catalog": session_catalog(t["sessions"], t["ingestion_log"]),
        "readings_enriched": readings_enriched(t["sensor_readings"], t["sessions"], t["sensors"]),
        "session_sensor_stats": stats,
        "rollup_1hz": rollup,
        "rollup_1hz_enriched": rollup_1hz_enriched(rollup, t["sessions"], t["sensors"]),
        "session_channels": session_channels(stats, t["sensors"]),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)
