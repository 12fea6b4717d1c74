"""Runnable jobs: each reads a folder of stored tables and returns a DataFrame.

Every function here takes `(spark, tables_dir)`, where `tables_dir` holds the
stored tables as `<name>.parquet`. Request-style queries (one session's
channels, a page of readings) pick their request from the data: the stored
session with the most readings, so they always exercise the largest group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import analytics, channels, laps, overlaps, quality, query, views
from paddock.plans import compact, corrections, ingest, registry, rollup, validate
from paddock.plans.warehouse import Warehouse
from paddock.session import fresh_dir
from paddock.sources import exports, specs
from paddock.sources.tables import Tables


def busiest_session(t: Tables) -> tuple[str, object]:
    """The stored session with the most readings (ties by id) and the middle
    instant of its readings' time span."""
    counts = t.sensor_readings.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.timestamp_micros(
            ((F.unix_micros(F.min("ts")) + F.unix_micros(F.max("ts"))) / 2).cast("long")
        ).alias("mid_ts"),
    )
    row = (
        counts.join(t.sessions.select("session_id"), "session_id", "left_semi")
        .orderBy(F.col("n").desc(), F.col("session_id"))
        .select("session_id", "mid_ts")
        .first()
    )
    return (row["session_id"], row["mid_ts"]) if row else ("", None)


# Views


def session_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.session_catalog(t.sessions, t.ingestion_log)


def readings_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.readings_enriched(t.sensor_readings, t.sessions, t.sensors)


def session_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.session_sensor_stats(Tables(spark, tables_dir).sensor_readings)


def rollup_1hz(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.rollup_1hz(Tables(spark, tables_dir).sensor_readings)


def rollup_1hz_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.rollup_1hz_enriched(views.rollup_1hz(t.sensor_readings), t.sessions, t.sensors)


def session_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.session_channels(views.session_sensor_stats(t.sensor_readings), t.sensors)


# Dashboard requests


def list_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return query.list_sessions(views.session_catalog(t.sessions, t.ingestion_log))


def list_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    session_id, _ = busiest_session(t)
    channels = views.session_channels(views.session_sensor_stats(t.sensor_readings), t.sensors)
    return query.list_channels(channels, session_id)


def list_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    session_id, _ = busiest_session(t)
    return query.list_stats(views.session_sensor_stats(t.sensor_readings), session_id)


def filter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest session's raw feed from the middle of its recording on."""
    t = Tables(spark, tables_dir)
    session_id, mid_ts = busiest_session(t)
    return query.filter_readings(
        t.sensor_readings, t.sessions, t.sensors, session_id, start=mid_ts, downsample="raw"
    )


def count_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the busiest session's 1 Hz feed."""
    t = Tables(spark, tables_dir)
    session_id, _ = busiest_session(t)
    filtered = query.filter_readings(t.sensor_readings, t.sessions, t.sensors, session_id)
    return query.count_readings(filtered)


def page_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows 101 to 600 of the busiest session's raw feed."""
    t = Tables(spark, tables_dir)
    session_id, _ = busiest_session(t)
    filtered = query.filter_readings(
        t.sensor_readings, t.sessions, t.sensors, session_id, downsample="raw"
    )
    return query.page_readings(filtered, limit=500, offset=100)


def readings_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest session's 1 Hz readings request: first page of 500 rows."""
    t = Tables(spark, tables_dir)
    session_id, _ = busiest_session(t)
    return query.readings_endpoint(
        t.sensor_readings, t.sessions, t.sensors, session_id, limit=500, offset=0
    )


# Quality


def validate_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.validate_ranges(t.sensor_readings, t.sensors)


def unknown_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.unknown_sensors(t.sensor_readings, t.sensors)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.constraint_violations(t.sessions, t.sensors, t.sensor_readings, t.ingestion_log)


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.out_of_range_readings(t.sensor_readings, t.sensors)


def out_of_range_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.out_of_range_summary(t.sensor_readings, t.sensors)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_readings(Tables(spark, tables_dir).sensor_readings)


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.late_readings(t.sensor_readings, t.sessions)


def unregistered_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.unregistered_channels(t.sensor_readings, t.sensors)


def multiply_logged_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.multiply_logged_sessions(t.ingestion_log, t.sessions)


def reconcile_log_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.reconcile_log_counts(t.ingestion_log, t.sensor_readings)


def empty_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.empty_sessions(t.sessions, t.sensor_readings, t.ingestion_log)


# Analytics


def session_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.session_overview(t.sessions, t.sensor_readings, t.sensors, t.ingestion_log)


def dead_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    channels = views.session_channels(views.session_sensor_stats(t.sensor_readings), t.sensors)
    return analytics.dead_channels(channels)


def sample_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sample_gaps(Tables(spark, tables_dir).sensor_readings)


def session_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.session_stints(Tables(spark, tables_dir).sensor_readings)


def session_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.session_coverage(t.sessions, t.sensor_readings)


def daily_reading_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_reading_volume(Tables(spark, tables_dir).sensor_readings)


def vehicle_channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.vehicle_channel_summary(t.sensor_readings, t.sessions)


def top_sessions_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.top_sessions_per_channel(t.sensor_readings, t.sensors)


def rolling_channel_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_channel_mean(Tables(spark, tables_dir).sensor_readings)


def pivot_session_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    session_id, _ = busiest_session(t)
    return analytics.pivot_session_wide(t.sensor_readings, session_id)


def hold_channel_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every channel's latest value at every instant of its session."""
    return channels.hold_channel_values(Tables(spark, tables_dir).sensor_readings)


def engine_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air-fuel ratio over engine speed and throttle opening for each vehicle."""
    t = Tables(spark, tables_dir)
    return channels.engine_map(t.sensor_readings, t.sessions)


def engine_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's engine running time, revolutions and overspeed, to plan rebuilds."""
    t = Tables(spark, tables_dir)
    return channels.engine_hours(t.sensor_readings, t.sessions, t.sensors)


def condition_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of low oil pressure at high engine speed."""
    return channels.condition_episodes(Tables(spark, tables_dir).sensor_readings)


def sensor_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.sensor_usage(t.sensors, t.sensor_readings)


def channel_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.channel_quantiles_approx(Tables(spark, tables_dir).sensor_readings)


def distinct_sessions_per_sensor_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_sessions_per_sensor_approx(Tables(spark, tables_dir).sensor_readings)


def channel_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throttle position against engine speed, per session."""
    return analytics.channel_correlation(Tables(spark, tables_dir).sensor_readings)


def out_of_range_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.out_of_range_episodes(t.sensor_readings, t.sensors)


def lap_times_from_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return laps.lap_channel_stats(t.sessions, t.sensor_readings)


def lap_channel_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel statistics of the two largest sessions with laps, side by side and lap by lap."""
    t = Tables(spark, tables_dir)
    return laps.lap_channel_compare(t.sessions, t.sensor_readings)


def lap_time_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where on the track each lap loses time against its session's fastest lap."""
    t = Tables(spark, tables_dir)
    return laps.lap_time_loss(t.sessions, t.sensor_readings, t.sensors)


# Exports, specs and loading


def _exports(t: Tables) -> DataFrame:
    return t.logger_exports


def scan_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.scan_exports(_exports(Tables(spark, tables_dir)))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return exports.parse_files(exports.scan_exports(exports.spread_files(_exports(t))))


def extract_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.extract_sessions(_parsed(spark, tables_dir))


def extract_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.extract_channels(_parsed(spark, tables_dir))


def extract_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.extract_samples(_parsed(spark, tables_dir))


def synthesize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.synthesize_timestamps(_parsed(spark, tables_dir))


def unpivot_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.unpivot_readings(_parsed(spark, tables_dir)).drop("check_keys")


def unit_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.unit_mismatches(exports.extract_channels(_parsed(spark, tables_dir)), t.sensors)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.duplicate_keys(_exports(t), t.sessions)


def duplicate_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.duplicate_exports(_exports(t), t.ingestion_log)


def skip_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.skip_loaded(exports.scan_exports(_exports(t)), t.ingestion_log)


def parse_sensor_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return specs.parse_sensor_specs(Tables(spark, tables_dir).spec_docs)


def spec_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return specs.spec_violations(Tables(spark, tables_dir).spec_docs)


def upsert_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return registry.upsert_sensors(t.sensors, t.spec_docs)


def registry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return registry.registry_changes(t.sensors, t.spec_docs)


def register_sensor_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the spec documents to a warehouse seeded from the tables; per-document outcomes."""
    t = Tables(spark, tables_dir)
    wh = Warehouse.create(spark, fresh_dir(spark, "warehouse"), sensors=t.sensors)
    ingest.register_specs(wh, t.spec_docs)
    return registry.document_outcomes(t.spec_docs)


def validate_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report on every export and write the bad ones to a fresh quarantine table."""
    t = Tables(spark, tables_dir)
    report = validate.validate_exports(_exports(t), t.sensors)
    target = fresh_dir(spark, "validate")
    report.write.parquet(f"{target}/report")
    stored = spark.read.parquet(f"{target}/report")
    validate.quarantine(stored, f"{target}/quarantine")
    return stored


def export_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the later delivery's exports share with each other and with the stored readings."""
    t = Tables(spark, tables_dir)
    return overlaps.export_overlaps(t.later_exports, t.sensor_readings)


def export_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of arrival, how long after their session's start the exports of both deliveries came."""
    t = Tables(spark, tables_dir)
    return overlaps.arrival_lag(t.logger_exports.union(t.later_exports))


def seeded_warehouse(spark: SparkSession, t: Tables) -> Warehouse:
    """A new warehouse in the shared folder, seeded with the stored tables."""
    return Warehouse.create(
        spark,
        fresh_dir(spark, "warehouse"),
        sessions=t.sessions,
        sensors=t.sensors,
        readings=t.sensor_readings,
        log=t.ingestion_log,
    )


def load_time_of(t: Tables):
    """A fixed load time for a batch: when the last export landed."""
    return _exports(t).agg(F.max("modification_time")).first()[0]


def run_ingest(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, DataFrame]:
    t = Tables(spark, tables_dir)
    wh = seeded_warehouse(spark, t)
    results = ingest.ingest_exports(wh, _exports(t), t.spec_docs, load_time=load_time_of(t))
    return wh, results


def ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing listing into a warehouse seeded from the tables."""
    return run_ingest(spark, tables_dir)[1]


def insert_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sessions table after ingesting the landing listing."""
    wh, _ = run_ingest(spark, tables_dir)
    return wh.sessions().drop("batch")


def append_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings appended per loaded export file."""
    _, results = run_ingest(spark, tables_dir)
    return results.where(F.col("status") == "loaded").select(
        "path", F.regexp_replace("source_file", "\\.csv$", "").alias("session_id"), "readings"
    )


def log_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion-log rows written by one ingest of the landing listing."""
    t = Tables(spark, tables_dir)
    wh, _ = run_ingest(spark, tables_dir)
    before = t.ingestion_log.select("packet_id")
    return wh.ingestion_log().drop("batch").join(before, "packet_id", "left_anti")


def refresh_sensor_1hz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the rollup of a warehouse seeded from the tables."""
    wh = seeded_warehouse(spark, Tables(spark, tables_dir))
    return rollup.refresh_sensor_1hz(wh)


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the readings of a warehouse seeded from the tables."""
    wh = seeded_warehouse(spark, Tables(spark, tables_dir))
    return compact.dedupe_readings(wh)


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings of a warehouse seeded from the tables, corrected by the later delivery."""
    t = Tables(spark, tables_dir)
    return corrections.apply_corrections(seeded_warehouse(spark, t), t.later_exports, load_time_of(t))


def load_landing(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, spec_docs: DataFrame | None = None
) -> DataFrame:
    """Load a landing folder's exports into the warehouse at `warehouse_dir`; one result row for each.

    A new folder gets an empty warehouse first. Exports that it already holds
    are skipped, so the job can run after every delivery.
    """
    wh = Warehouse.open_or_create(spark, warehouse_dir)
    docs = spec_docs if spec_docs is not None else spark.createDataFrame([], schemas.SPEC_DOCS)
    return ingest.ingest_exports(wh, exports.read_landing(spark, landing_dir), docs)


def register_warehouse_views(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Register a warehouse's tables and the six views over them for Spark SQL; returns the names."""
    wh = Warehouse(spark, warehouse_dir)
    return views.name_views(wh.tables(), wh.rollup())


def request_readings(spark: SparkSession, warehouse_dir: str, session_id: str, **request) -> DataFrame:
    """A page of one session's readings from a warehouse; 1 Hz requests read its stored rollup.

    `request` takes the filters and paging of `query.readings_endpoint`.
    """
    wh = Warehouse(spark, warehouse_dir)
    t = wh.tables()
    return query.readings_endpoint(
        t["sensor_readings"], t["sessions"], t["sensors"], session_id, rollup=wh.rollup(), **request
    )


def dashboard_feed(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The 1 Hz feed of all sessions of a warehouse, from its stored rollup."""
    wh = Warehouse(spark, warehouse_dir)
    t = wh.tables()
    return views.rollup_1hz_enriched(wh.rollup(), t["sessions"], t["sensors"])
