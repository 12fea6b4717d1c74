"""A Parquet warehouse with a commit log: atomic visibility without deletes.

Layout under the root folder:

    sessions/batch=<b>/                   sessions added by a load
    sensor_readings/day=<d>/batch=<b>/    one more per load, one after a compaction or correction
    ingestion_log/batch=<b>/
    sensors/version=<v>/                  one full registry per version
    sensor_1hz/day=<d>/rev=<r>/           rollup, rewritten per touched day
    _commits/<seq>-<kind>-<id>/           one small record per commit
    _snapshots/<seq>-snapshot-<id>/       all records up to a commit, in one file

Every write goes to a path no earlier write used, and becomes visible only
when its commit record is written afterwards. Readers resolve the newest
snapshot and the few records after it into literal partition filters, so an
interrupted writer leaves nothing visible, a retry never duplicates rows, and
superseded folders are never scanned.
Nothing is ever deleted or overwritten; superseded files stay in place.
Assumes one writer at a time.
"""

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from paddock import schemas
from paddock.functions.timefmt import utc_day

COMMIT = StructType(
    [
        StructField("seq", LongType()),
        StructField("kind", StringType()),
        StructField("batch", StringType()),
        StructField("version", StringType()),
        StructField("days", ArrayType(DateType())),
        StructField("covered_seq", LongType()),
        StructField("at", TimestampType()),
        StructField("tag", StringType()),
    ]
)

SEED, LOAD, REGISTRY, ROLLUP, COMPACT = "seed", "load", "registry", "rollup", "compact"
# Adds sessions and log rows like a load, but its readings replace those of their days.
CORRECTION = "correction"
SNAPSHOT = "snapshot"
RECORDS_PER_SNAPSHOT = 64


def _with(schema: StructType, *extra: tuple) -> StructType:
    return StructType(list(schema.fields) + [StructField(n, t) for n, t in extra])


READINGS_STORED = _with(schemas.SENSOR_READINGS, ("day", DateType()), ("batch", StringType()))
SESSIONS_STORED = _with(schemas.SESSIONS, ("batch", StringType()))
LOG_STORED = _with(schemas.INGESTION_LOG, ("batch", StringType()))
SENSORS_STORED = _with(schemas.SENSORS, ("version", StringType()))
ROLLUP_STORED = _with(schemas.ROLLUP, ("day", DateType()), ("rev", StringType()))


def new_id() -> str:
    return uuid.uuid4().hex[:16]


def in_folders(outer: str, inner: str, folders: list[str]) -> Column:
    """Whether a row lies in one of the `<outer>/<inner>` partition folders.

    Only partition columns and literals take part, so Spark lists no other folder's files.
    """
    return F.concat_ws("/", F.col(outer).cast("string"), F.col(inner)).isin(folders)


@dataclass
class State:
    """The visible state resolved from the commit records, oldest first."""

    commits: list = field(default_factory=list)

    def _last(self, *kinds):
        return next((c for c in reversed(self.commits) if c["kind"] in kinds), None)

    @property
    def registry_version(self) -> str | None:
        c = self._last(SEED, REGISTRY)
        return c["version"] if c else None

    def batches(self) -> list[str]:
        """Committed batches of the sessions and the ingestion log."""
        return [c["batch"] for c in self.commits if c["kind"] in (SEED, LOAD, CORRECTION)]

    def reading_folders(self) -> dict[date, list[str]]:
        """The batches that hold each day's readings; a compaction or correction replaces those before it."""
        live: dict[date, list[str]] = {}
        for c in self.commits:
            if c["kind"] in (SEED, LOAD, COMPACT, CORRECTION):
                before = () if c["kind"] in (COMPACT, CORRECTION) else live
                for d in c["days"] or []:
                    live[d] = [*(live[d] if d in before else []), c["batch"]]
        return live

    def tagged(self, tag: str) -> list:
        return [c for c in self.commits if c.get("tag") == tag]

    @property
    def rollup_covered(self) -> int:
        c = self._last(ROLLUP)
        return c["covered_seq"] if c else 0

    def rollup_revisions(self) -> dict:
        """Current rollup revision of each day (the latest refresh that wrote it)."""
        revs: dict = {}
        for c in self.commits:
            if c["kind"] == ROLLUP:
                revs |= dict.fromkeys(c["days"] or [], c["version"])
        return revs

    def pending_rollup_days(self) -> tuple[list[date], int]:
        """Days whose readings changed since the last refresh, and the newest commit considered."""
        newer = [c for c in self.commits if c["seq"] > self.rollup_covered and c["kind"] in (SEED, LOAD, COMPACT, CORRECTION)]
        return sorted({d for c in newer for d in c["days"] or []}), max((c["seq"] for c in newer), default=0)


class Warehouse:
    """Handle on a warehouse folder (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # commit log

    def _folder(self, sub: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(sub))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _exists(self, sub: str) -> bool:
        fs, path = self._folder(sub)
        return fs.exists(path)

    def _records(self) -> list[str]:
        """Names in the commit log since the newest snapshot, that snapshot first."""
        if not self._exists("_commits"):
            return []
        fs, path = self._folder("_commits")
        names = sorted((s.getPath().getName() for s in fs.listStatus(path)), reverse=True)
        newest = next((i for i, name in enumerate(names) if f"-{SNAPSHOT}-" in name), len(names))
        return names[: newest + 1][::-1]

    def state(self) -> State:
        records = self._records()
        if not records:
            return State([])
        paths = [self.path("_snapshots" if f"-{SNAPSHOT}-" in name else "_commits", name) for name in records]
        rows = self.spark.read.schema(COMMIT).parquet(*paths).collect()
        return State(sorted((r.asDict() for r in rows), key=lambda c: c["seq"]))

    def commit(
        self, kind: str, *, batch=None, version=None, days=None, covered_seq=None, tag=None
    ) -> int:
        records = self._records()
        seq = int(records[-1].split("-")[0]) + 1 if records else 1
        record = {
            "seq": seq,
            "kind": kind,
            "batch": batch,
            "version": version,
            "days": sorted(days) if days is not None else None,
            "covered_seq": covered_seq,
            "at": datetime.now(timezone.utc),
            "tag": tag,
        }
        self._write_records([record], "_commits", f"{seq:012d}-{kind}-{new_id()}")
        if len(records) >= RECORDS_PER_SNAPSHOT:
            self._snapshot(seq + 1)
        return seq

    def _write_records(self, records: list[dict], *parts: str) -> None:
        self.spark.createDataFrame(records, COMMIT).coalesce(1).write.parquet(self.path(*parts))

    def _snapshot(self, seq: int) -> None:
        """Gather all records in one file; its name enters the log only once it is complete."""
        name = f"{seq:012d}-{SNAPSHOT}-{new_id()}"
        self._write_records(self.state().commits, "_snapshots", name)
        fs, path = self._folder(f"_commits/{name}")
        fs.mkdirs(path)

    # readers

    def readings(self, days: list[date] | None = None) -> DataFrame:
        """Visible readings, of the given UTC days only if any are named."""
        live = self.state().reading_folders()
        wanted = live if days is None else live.keys() & set(days)
        folders = sorted(f"{d}/{batch}" for d in wanted for batch in live[d])
        df = self.spark.read.schema(READINGS_STORED).parquet(self.path("sensor_readings"))
        return df.where(in_folders("day", "batch", folders))

    def sessions(self) -> DataFrame:
        df = self.spark.read.schema(SESSIONS_STORED).parquet(self.path("sessions"))
        return df.where(F.col("batch").isin(self.state().batches()))

    def ingestion_log(self) -> DataFrame:
        df = self.spark.read.schema(LOG_STORED).parquet(self.path("ingestion_log"))
        return df.where(F.col("batch").isin(self.state().batches()))

    def sensors(self) -> DataFrame:
        df = self.spark.read.schema(SENSORS_STORED).parquet(self.path("sensors"))
        return df.where(F.col("version") == F.lit(self.state().registry_version)).drop("version")

    def rollup(self) -> DataFrame:
        """The stored 1 Hz rollup: for each day, the revision of its latest refresh."""
        revs = self.state().rollup_revisions()
        if not revs or not self._exists("sensor_1hz"):
            return self.spark.createDataFrame([], schemas.ROLLUP)
        stored = self.spark.read.schema(ROLLUP_STORED).parquet(self.path("sensor_1hz"))
        current = sorted(f"{d}/{rev}" for d, rev in revs.items())
        return stored.where(in_folders("day", "rev", current)).select(*schemas.ROLLUP.fieldNames())

    def tables(self) -> dict[str, DataFrame]:
        """The stored tables under their names, without the columns that only lay out files."""
        stored = {
            "sessions": self.sessions(),
            "sensors": self.sensors(),
            "sensor_readings": self.readings(),
            "ingestion_log": self.ingestion_log(),
        }
        return {name: df.select(*schemas.TABLES[name].fieldNames()) for name, df in stored.items()}

    # writers (uncommitted until `commit`)

    def write_readings(self, readings: DataFrame, batch: str, rows_hint: int | None = None) -> None:
        """Append readings under a new batch, laid out by UTC day and sorted by
        session, sensor and time so row-group statistics prune key lookups.

        Range partitioning samples the keys, so a day or session holding a
        large share of the rows is split over many tasks.
        """
        out = readings.select(
            "ts", "session_id", "sensor_name", "value", utc_day(F.col("ts")).alias("day")
        ).withColumn("batch", F.lit(batch))
        order = ["day", "session_id", "sensor_name", "ts"]
        if rows_hint is None:
            # Unknown size: the session's shuffle partitions, coalesced by AQE.
            out = out.repartitionByRange(*order)
        else:
            out = out.repartitionByRange(rows_hint // 1_000_000 + 1, *order)
        out = out.sortWithinPartitions(*order)
        out.write.mode("append").partitionBy("day", "batch").parquet(self.path("sensor_readings"))

    def write_sessions(self, sessions: DataFrame, batch: str) -> None:
        sessions.select(*schemas.SESSIONS.fieldNames()).write.mode("append").parquet(
            self.path("sessions", f"batch={batch}")
        )

    def write_log(self, log: DataFrame, batch: str) -> None:
        log.select(*schemas.INGESTION_LOG.fieldNames()).write.mode("append").parquet(
            self.path("ingestion_log", f"batch={batch}")
        )

    def write_sensors(self, sensors: DataFrame, version: str) -> None:
        sensors.select(*schemas.SENSORS.fieldNames()).coalesce(1).write.parquet(
            self.path("sensors", f"version={version}")
        )

    def write_rollup(self, rollup: DataFrame, rev: str) -> None:
        """Write a revision of the rollup, each task few days and a long day in many tasks."""
        out = rollup.withColumn("day", utc_day(F.col("bucket"))).withColumn("rev", F.lit(rev))
        out = out.repartitionByRange("day", "session_id", "sensor_name", "bucket")
        out.write.mode("append").partitionBy("day", "rev").parquet(self.path("sensor_1hz"))

    def days_written(self, batch: str) -> list[date]:
        """UTC days for which a batch wrote readings, committed or not (a short list: calendar days)."""
        stored = self.spark.read.schema(READINGS_STORED).parquet(self.path("sensor_readings"))
        return [r["day"] for r in stored.where(F.col("batch") == batch).select("day").distinct().collect()]

    # creation

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        sessions: DataFrame | None = None,
        sensors: DataFrame | None = None,
        readings: DataFrame | None = None,
        log: DataFrame | None = None,
    ) -> "Warehouse":
        """Start a warehouse at a new `root` holding the given tables as its seed.

        A table not given starts empty.
        """
        def given(df: DataFrame | None, schema) -> DataFrame:
            return df if df is not None else spark.createDataFrame([], schema)

        sessions = given(sessions, schemas.SESSIONS)
        sensors = given(sensors, schemas.SENSORS)
        readings = given(readings, schemas.SENSOR_READINGS)
        log = given(log, schemas.INGESTION_LOG)
        wh = cls(spark, root)
        if wh._exists("_commits"):
            raise FileExistsError(f"{root} already holds a warehouse")
        batch, version = f"seed-{new_id()}", f"v-{new_id()}"
        wh.write_sensors(sensors, version)
        wh.write_sessions(sessions, batch)
        wh.write_log(log, batch)
        wh.write_readings(readings, batch)
        wh.commit(SEED, batch=batch, version=version, days=wh.days_written(batch))
        return wh

    @classmethod
    def open_or_create(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The warehouse at `root`, started empty when there is none."""
        wh = cls(spark, root)
        return wh if wh._exists("_commits") else cls.create(spark, root)
