"""Correct stored readings with sessions exported anew: the newest export's value wins."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.joins import bounded_broadcast
from paddock.functions.timefmt import DEFAULT_ZONE, utc_day
from paddock.plans import ingest
from paddock.plans.rollup import refresh_sensor_1hz
from paddock.plans.warehouse import CORRECTION, Warehouse, new_id
from paddock.session import fresh_dir
from paddock.sources import exports as X

KEY = ["session_id", "sensor_name", "ts"]


def apply_corrections(
    wh: Warehouse, exports: DataFrame, load_time: datetime | None = None, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Merge the readings of all sound exports into the stored ones; returns the readings afterwards.

    Files apply in order of arrival, ties by path. Each key (session, sensor,
    instant) that one of them holds is left with one row, the value of the last;
    other stored rows stay, repeats and conflicts included. A file with any
    fault changes nothing. Sessions not stored yet get a row, and contents not
    logged yet a log row. Only days on which something differs are written
    again, so applying the same files twice writes nothing the second time.
    """
    load_time = load_time or datetime.now(timezone.utc)
    meta, readings = ingest.parse_batch(exports, zone, by_arrival=True)
    faulty = bounded_broadcast(X.duplicate_key_files(readings))
    sound = meta.where(F.col("reason").isNull()).join(faulty, "path", "left_anti").checkpoint()
    values = readings.join(bounded_broadcast(sound.select("path", "order_key")), "path")

    merged = fresh_dir(wh.spark, "corrections")
    newest = F.max_by(F.struct("value"), "order_key")["value"]
    values.groupBy(*KEY).agg(newest.alias("value")).withColumn("day", utc_day(F.col("ts"))).write.parquet(merged)
    new = wh.spark.read.parquet(merged)

    days = _changed_days(wh, new)
    batch = f"c-{new_id()}"
    if days:
        new = new.where(F.col("day").isin(days)).drop("day")
        kept = wh.readings(days).select(*KEY, "value").join(new.select(*KEY), KEY, "left_anti")
        wh.write_readings(kept.unionByName(new), batch)

    first = sound.groupBy("packet_id").agg(F.min("order_key").alias("order_key"))
    unlogged = sound.join(first, ["packet_id", "order_key"], "left_semi").join(
        wh.ingestion_log().select("packet_id"), "packet_id", "left_anti"
    )
    per_file = readings.groupBy("path").agg(F.count(F.lit(1)).alias("readings"))
    log = ingest.log_rows(unlogged, per_file, load_time).checkpoint()
    sessions = ingest.new_sessions(sound, wh, load_time).checkpoint()
    if days or not log.isEmpty() or not sessions.isEmpty():
        wh.write_sessions(sessions, batch)
        wh.write_log(log, batch)
        wh.commit(CORRECTION, batch=batch, days=days)
        refresh_sensor_1hz(wh)
    return wh.readings().select("ts", "session_id", "sensor_name", "value")


def _changed_days(wh: Warehouse, new: DataFrame) -> list:
    """The UTC days on which a key of `new` isn't stored as exactly one row with its value."""
    touched = [row["day"] for row in new.select("day").distinct().collect()]
    sessions = bounded_broadcast(new.select("session_id").distinct())
    stored = (
        wh.readings(touched)
        .join(sessions, "session_id", "left_semi")
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("stored_value"))
    )
    same = (F.col("n") == 1) & F.col("value").eqNullSafe(F.col("stored_value"))
    changed = new.join(stored, KEY, "left").where(~F.coalesce(same, F.lit(False)))
    return sorted(row["day"] for row in changed.select("day").distinct().collect())
