"""Idempotent, failure-isolating load of logger exports into the warehouse.

The batch is one Spark plan over all files (no per-file loop):

1. register the spec documents (a new registry version);
2. parse every `*.csv` export, giving each file a failure reason or none;
3. for parseable files whose bytes are not logged yet, check reading keys:
   within the file, against stored readings of the same sessions and days
   (partition-pruned), and between files of the same session in the batch;
4. decide each file in path order: `error`, `skipped` (bytes already logged
   or loaded earlier in this run) or `loaded`. Files interact only through
   equal bytes or a shared session, so decisions are made per connected group
   of such files (a handful of metadata rows) by a fold in path order;
5. write sessions, readings (by UTC day) and log rows of the loaded files
   under a new batch, then commit the batch so it becomes visible at once;
6. refresh the 1 Hz rollup for the days that received readings.

Any step can be interrupted: uncommitted writes stay invisible and a rerun
redoes the batch under a new id.
"""

from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.joins import bounded_broadcast
from paddock.functions.selection import first_claimants
from paddock.functions.timefmt import DEFAULT_ZONE, utc_day
from paddock.operators.quality import bounded_specs, out_of_range
from paddock.plans.registry import upsert_sensors
from paddock.plans.rollup import refresh_sensor_1hz
from paddock.plans.warehouse import LOAD, REGISTRY, Warehouse, new_id
from paddock.schemas import FILE_RESULT
from paddock.session import fresh_dir
from pyspark.sql.types import StringType, StructField, StructType
from paddock.sources import exports as X

KEY_COLLISION = "key_collision"
RESULTS_STORED = StructType(list(FILE_RESULT.fields) + [StructField("batch", StringType())])


def register_specs(wh: Warehouse, spec_docs: DataFrame) -> DataFrame:
    """Write the registry after applying the accepted documents as a new version."""
    merged = upsert_sensors(wh.sensors(), spec_docs)
    version = f"v-{new_id()}"
    wh.write_sensors(merged, version)
    wh.commit(REGISTRY, version=version)
    return wh.sensors()


def parse_batch(
    exports: DataFrame, zone: str = DEFAULT_ZONE, by_arrival: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse a batch once: (file metadata, readings of parseable files).

    `order_key` orders files for the decisions: by path, or with
    `by_arrival` by modification time first (ties by path).
    """
    arrival = F.col("modification_time") if by_arrival else F.lit(None).cast("timestamp")
    ordered = exports.withColumn("order_key", F.struct(arrival.alias("t"), F.col("path").alias("p")))
    scanned = X.scan_exports(X.spread_files(ordered), keep=("order_key",))
    files = X.parse_files(scanned, zone).drop("text")
    files = files.checkpoint()
    meta = files.select(
        "path",
        "order_key",
        "source_file",
        "session_id",
        "packet_id",
        "reason",
        F.col("n_samples").alias("row_count"),
        "check_keys",
        "vehicle",
        "racer",
        "championship",
        "session_name",
        "comment",
        "started_at",
        "sample_rate_hz",
        "duration_s",
        "segment_times",
    )
    readings = X.unpivot_readings(files, zone)
    return meta, readings


def candidate_files(meta: DataFrame, wh: Warehouse) -> DataFrame:
    """File metadata with `logged`: whether the file's bytes are already in the log."""
    logged = wh.ingestion_log().select("packet_id").distinct().withColumn("logged", F.lit(True))
    return meta.join(bounded_broadcast(logged), "packet_id", "left").withColumn(
        "logged", F.coalesce(F.col("logged"), F.lit(False))
    )


def file_facts(cand: DataFrame, registry: DataFrame) -> DataFrame:
    """Per file with readings in `cand`: their number, how many are `out_of_range`, and their UTC `days`."""
    outside = out_of_range(F.col("value"), F.col("min_range"), F.col("max_range"))
    return (
        cand.join(bounded_broadcast(bounded_specs(registry)), "sensor_name", "left")
        .groupBy("path", utc_day(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(outside).alias("out_of_range"))
        .groupBy("path")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("out_of_range").alias("out_of_range"),
            F.collect_list("day").alias("days"),
        )
    )


def days_of(facts: DataFrame) -> list[date]:
    """The UTC days of some files' readings (a short list: calendar days)."""
    return [r["day"] for r in facts.select(F.explode("days").alias("day")).distinct().collect()]


def decide_files(files: DataFrame, cand: DataFrame, days: list[date], wh: Warehouse) -> DataFrame:
    """Status and error of every export file of the batch.

    `files` is `candidate_files(...)`; `cand` the readings of the parseable,
    not yet logged files, and `days` the UTC days that they fall on.
    """
    candidates = files.where(F.col("reason").isNull() & ~F.col("logged"))
    keys = ["session_id", "sensor_name", "ts"]
    copy = ["packet_id", "session_id"]

    # Files with equal bytes and equal session id hold identical readings, so
    # the first of them (in decision order) stands for all: its key facts are
    # theirs, and copies are never compared with each other. Many copies of
    # one export then add rows, not pairs.
    first_copy = Window.partitionBy(*copy).orderBy("order_key")
    reps = (
        candidates.select("path", *copy, "order_key")
        .withColumn("_nth", F.row_number().over(first_copy))
        .where(F.col("_nth") == 1)
        .drop("_nth")
        .checkpoint()
    )
    rep_cand = cand.join(bounded_broadcast(reps.select("path")), "path", "left_semi")

    dup = X.duplicate_key_files(rep_cand).withColumn("dup_key", F.lit(True))

    sessions = bounded_broadcast(reps.select("session_id").distinct())
    stored = wh.readings(days).join(sessions, "session_id", "left_semi").select(*keys)
    # Most exports bring new sessions; only the readings of sessions already held can collide with stored ones.
    held = bounded_broadcast(stored.select("session_id").distinct().checkpoint())
    stored_hit = (
        rep_cand.join(held, "session_id", "left_semi")
        .join(stored.distinct(), keys, "left_semi")
        .select("path")
        .distinct()
        .withColumn("stored_collision", F.lit(True))
    )

    able = reps.join(dup, "path", "left_anti").join(stored_hit, "path", "left_anti").checkpoint()
    multi = able.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("session_id")
    rivals = able.join(bounded_broadcast(multi), "session_id", "left_semi").select("path")
    shared = rep_cand.join(bounded_broadcast(rivals), "path", "left_semi").select("path", *keys).distinct()
    # A reading key that several files hold is claimed by all of them. Keys with the same holders make
    # one claim, named by a checksum of the paths, so claims grow with the ways in which files overlap.
    holders = Window.partitionBy(*keys)
    checksum = [F.bit_xor(F.xxhash64("path", F.lit(seed))).over(holders) for seed in (1, 2)]
    key_claims = (
        shared.select("path", F.count(F.lit(1)).over(holders).alias("n"), F.concat_ws(":", *checksum).alias("claim"))
        .where("n > 1")
        .select("path", "claim")
        .distinct()
    )
    claims = able.select("path", F.col("packet_id").alias("claim")).union(key_claims)
    places = able.select("path", F.col("order_key").alias("place"))
    chosen = first_claimants(claims.join(places, "path").select(F.col("path").alias("item"), "place", "claim"))

    loaded = able.join(chosen.withColumnRenamed("item", "path"), "path", "left_semi").select(
        "packet_id", F.col("order_key").alias("loaded_at")
    )
    status = (
        F.when(F.col("reason").isNotNull(), "error")
        .when(F.col("logged") | (F.col("loaded_at") < F.col("order_key")), "skipped")
        .when(F.col("loaded_at") == F.col("order_key"), "loaded")
        .otherwise("error")
    )
    repeated = dup.join(reps, "path").select(*copy, "dup_key")
    error = F.coalesce("reason", F.when(F.col("dup_key"), X.DUPLICATE_KEY).otherwise(KEY_COLLISION))
    decided = files.join(loaded, "packet_id", "left").join(repeated, copy, "left").withColumn("status", status)
    return decided.select("path", "status", F.when(F.col("status") == "error", error).alias("error"))


def new_sessions(meta: DataFrame, wh: Warehouse, load_time: datetime) -> DataFrame:
    """The session rows of the files in `meta`, of each session not stored yet the first."""
    first = Window.partitionBy("session_id").orderBy("order_key")
    return (
        meta.join(wh.sessions().select("session_id").distinct(), "session_id", "left_anti")
        .withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") == 1)
        .withColumn("created_at", F.lit(load_time))
    )


def log_rows(meta: DataFrame, per_file: DataFrame, load_time: datetime) -> DataFrame:
    """The log rows of the files in `meta`; `per_file` counts their `readings`."""
    return meta.join(per_file, "path", "left").select(
        "packet_id",
        "session_id",
        "source_file",
        F.col("row_count").cast("int"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("reading_count"),
        F.lit(load_time).alias("loaded_at"),
    )


def load_batch(
    wh: Warehouse,
    exports: DataFrame,
    registry: DataFrame,
    load_time: datetime,
    zone: str = DEFAULT_ZONE,
    by_arrival: bool = False,
    tag: str | None = None,
    on_step: Callable[[str], None] | None = None,
) -> str:
    """Decide and write one batch of exports; returns the committed batch id.

    Sessions, readings, log rows and the per-file results are written under a
    new batch id and become visible together with the batch's commit record
    (`tag` marks the commit, e.g. a stream's micro-batch).
    """
    step = on_step or (lambda name: None)
    meta, readings = parse_batch(exports, zone, by_arrival)
    files = candidate_files(meta, wh).checkpoint()
    todo = files.where(F.col("reason").isNull() & ~F.col("logged")).select("path")
    # The key checks each read a few columns of the candidates, so these are kept as Parquet.
    parsed = fresh_dir(wh.spark, "parsed-readings")
    readings = readings.drop("sample_idx", "position").join(bounded_broadcast(todo), "path", "left_semi")
    readings.write.parquet(parsed)
    cand = wh.spark.read.schema(readings.schema).parquet(parsed)
    facts = file_facts(cand, registry).checkpoint()
    decisions = decide_files(files, cand, days_of(facts), wh).checkpoint()
    loaded_b = bounded_broadcast(decisions.where(F.col("status") == "loaded").select("path"))
    new_readings = cand.join(loaded_b, "path", "left_semi")
    per_file = facts.join(loaded_b, "path", "left_semi")
    loaded_meta = meta.join(loaded_b, "path", "left_semi")
    batch = f"b-{new_id()}"
    n_new = per_file.agg(F.coalesce(F.sum("readings"), F.lit(0))).first()[0]

    wh.write_sessions(new_sessions(loaded_meta, wh, load_time), batch)
    step("sessions")
    if n_new:
        wh.write_readings(new_readings, batch, rows_hint=n_new)
    step("readings")
    wh.write_log(log_rows(loaded_meta, per_file, load_time), batch)
    step("log")

    loaded_flag = F.col("status") == "loaded"
    results = meta.select("path", "source_file").join(decisions, "path").join(per_file, "path", "left")
    results.select(
        "path",
        "source_file",
        "status",
        F.when(loaded_flag, F.coalesce(F.col("readings"), F.lit(0))).otherwise(0).cast("long").alias("readings"),
        F.when(loaded_flag, F.coalesce(F.col("out_of_range"), F.lit(0))).otherwise(0).cast("long").alias(
            "out_of_range"
        ),
        F.when(F.col("status") == "error", F.col("error")).alias("error"),
    ).write.parquet(wh.path("_runs", f"batch={batch}"))
    step("results")
    wh.commit(LOAD, batch=batch, days=days_of(per_file), tag=tag)
    step("commit")
    return batch


def batch_results(wh: Warehouse, batches: list[str]) -> DataFrame:
    """Per-file results of committed batches."""
    df = wh.spark.read.schema(RESULTS_STORED).parquet(wh.path("_runs"))
    return df.where(F.col("batch").isin(batches)).drop("batch")


def ingest_exports(
    wh: Warehouse,
    exports: DataFrame,
    spec_docs: DataFrame,
    load_time: datetime | None = None,
    zone: str = DEFAULT_ZONE,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load a batch of exports; returns one result row per `*.csv` export file.

    Registers the spec documents first, then loads, then refreshes the 1 Hz
    rollup. `on_step(name)` is called after each write, for progress reporting.
    """
    step = on_step or (lambda name: None)
    load_time = load_time or datetime.now(timezone.utc)
    registry = register_specs(wh, spec_docs)
    step("registry")
    batch = load_batch(wh, exports, registry, load_time, zone, on_step=step)
    refresh_sensor_1hz(wh)
    step("rollup")
    return batch_results(wh, [batch])
