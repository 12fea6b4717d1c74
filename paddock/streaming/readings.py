"""Streams over arriving readings: 1 Hz rollup, channel statistics, alerts.

The source is any streaming DataFrame of readings (`ts, session_id,
sensor_name, value`), for instance `spark.readStream.parquet(folder)` over
a folder that receives reading files.

The rollup and the statistics are the batch operators themselves, applied to
the stream. Spark keeps their state with the stream's checkpoint, for every key
and without a time limit, so a reading may be late by any length. Each
micro-batch adds the rows that it changed to a table below the stream's folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from paddock import schemas
from paddock.functions.joins import bounded_broadcast
from paddock.operators.quality import bounded_specs, out_of_range
from paddock.operators.views import rollup_1hz, session_sensor_stats

STATS = "session_id string, sensor_name string, n long, avg_value double, min_value double, max_value double"


def _keep_changes(rows: DataFrame, folder: str, trigger: dict | None) -> StreamingQuery:
    """Run a streaming aggregation; what each micro-batch changes is stored with its number.

    A micro-batch that is run again after a stop writes the same rows under the same number.
    """

    def store(changed: DataFrame, epoch: int) -> None:
        changed.withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(f"{folder}/changes")

    writer = rows.writeStream.outputMode("update").foreachBatch(store)
    return writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(**(trigger or {"availableNow": True})).start()


def _newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key that the latest micro-batch with it wrote."""
    values = [name for name in changes.columns if name not in (*keys, "epoch")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("row"))
    return latest.select(*keys, "row.*")


def rollup_1hz_stream(readings: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a stored 1 Hz rollup current in `folder`, which belongs to this stream; late rows update their bucket."""
    return _keep_changes(rollup_1hz(readings), folder, trigger)


def read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    changes = spark.read.schema(StructType([*schemas.ROLLUP.fields, StructField("epoch", LongType())])).parquet(f"{folder}/changes")
    return _newest(changes, ["session_id", "sensor_name", "bucket"]).select(*schemas.ROLLUP.fieldNames())


def session_stats_stream(readings: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each channel's row count, mean, minimum and maximum current in `folder`, which belongs to this stream."""
    return _keep_changes(session_sensor_stats(readings), folder, trigger)


def read_stats(spark: SparkSession, folder: str) -> DataFrame:
    changes = spark.read.schema(f"{STATS}, epoch long").parquet(f"{folder}/changes")
    return _newest(changes, ["session_id", "sensor_name"])


def out_of_range_alerts_stream(
    readings: DataFrame, sensors: DataFrame, alerts_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append an alert for every arriving out-of-range reading (exactly once).

    A stateless stream-static join against the bounded registry; the Parquet
    file sink records committed files per epoch, so replays add nothing.
    """
    bounds = bounded_broadcast(bounded_specs(sensors))
    alerts = (
        readings.join(bounds, "sensor_name")
        .where(out_of_range(F.col("value"), F.col("min_range"), F.col("max_range")))
        .select("session_id", "sensor_name", "ts", "value", "min_range", "max_range")
    )
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
