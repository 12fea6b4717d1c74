"""What a delivery of exports has in common with itself and with the stored readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.joins import bounded_broadcast
from paddock.functions.timefmt import DEFAULT_ZONE
from paddock.sources import exports as X

KEY = ["session_id", "sensor_name", "ts"]


def sound_files(exports: DataFrame, zone: str = DEFAULT_ZONE) -> tuple[DataFrame, DataFrame]:
    """(files, readings) of the exports without any fault, parsed once."""
    keep = ("modification_time",) if "modification_time" in exports.columns else ()
    files = X.parse_files(X.scan_exports(X.spread_files(exports), keep=keep), zone).drop("text").checkpoint()
    repeated = bounded_broadcast(X.duplicate_key_files(X.unpivot_readings(files, zone)))
    sound = files.where(F.col("reason").isNull()).join(repeated, "path", "left_anti")
    return sound, X.unpivot_readings(sound, zone)


def export_overlaps(exports: DataFrame, stored: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """For each sound export, how many readings others or the store have too, and how many of those differ.

    (path, session_id, readings, shared, stored, conflicting). Files with equal
    bytes never count against each other. Of the files with one name and equal
    bytes only the first is compared, and its counts hold for all, so many
    copies of an export add a row each and no pairs. A reading needs no partner
    by name: that a key has several contents, or several values, tells enough.
    """
    files, readings = sound_files(exports, zone)
    copy = ["packet_id", "session_id"]
    first = files.groupBy(*copy).agg(F.min("path").alias("path"))
    compared = readings.join(bounded_broadcast(first.select("path", "packet_id")), "path").select(
        "path", "packet_id", *KEY, "value"
    )
    holders = Window.partitionBy(*KEY)
    with_peers = compared.select(
        "*",
        (F.min("packet_id").over(holders) != F.max("packet_id").over(holders)).alias("shared"),
        (F.min("value").over(holders) != F.max("value").over(holders)).alias("peers_differ"),
    )
    sessions = bounded_broadcast(first.select("session_id").distinct())
    held = (
        stored.join(sessions, "session_id", "left_semi")
        .groupBy(*KEY)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (F.count("value") < F.count(F.lit(1))).alias("has_null"),
        )
    )
    stored_differs = F.col("has_null") | (F.col("low") != F.col("value")) | (F.col("high") != F.col("value"))
    counts = (
        with_peers.join(held, KEY, "left")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if("shared").alias("shared"),
            F.count_if(F.col("has_null").isNotNull()).alias("stored"),
            F.count_if(F.col("peers_differ") | F.coalesce(stored_differs, F.lit(False))).alias("conflicting"),
        )
    )
    per_copy = first.join(counts, "path", "left").drop("path").na.fill(0)
    return files.select("path", *copy).join(per_copy, copy).select(
        "path", "session_id", "readings", "shared", "stored", "conflicting"
    )


def arrival_lag(exports: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per UTC day of arrival, how long after their session's start exports arrived.

    (landing_day, exports, undated, min_lag_s, median_lag_s, avg_lag_s, max_lag_s);
    `undated` counts exports without a readable start.
    """
    scanned = X.scan_exports(X.spread_files(exports), keep=("modification_time",))
    started = X.extract_sessions(X.parse_files(scanned, zone)).select("path", "started_at")
    arrived = exports.where(F.col("path").endswith(".csv")).select("path", "modification_time")
    lag = (F.unix_micros("modification_time") - F.unix_micros("started_at")) / 1e6
    return (
        arrived.join(started, "path", "left")
        .groupBy(F.to_date("modification_time").alias("landing_day"))
        .agg(
            F.count(F.lit(1)).alias("exports"),
            F.count_if(F.col("started_at").isNull()).alias("undated"),
            F.min(lag).alias("min_lag_s"),
            F.median(lag).alias("median_lag_s"),
            F.avg(lag).alias("avg_lag_s"),
            F.max(lag).alias("max_lag_s"),
        )
    )
