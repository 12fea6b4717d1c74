"""The dashboard's data requests as DataFrame queries.

`filter_readings` builds one logical plan; `count_readings` and
`page_readings` are two actions on it, and `readings_endpoint` packs both into
the one-row envelope the dashboard serves. Session, sensor and time filters
are applied to the readings before the joins so they reach the Parquet scan.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.windows import CHUNK_MICROS, time_chunk
from paddock.operators.views import (
    CATALOG_COLUMNS,
    readings_enriched,
    rollup_1hz,
    rollup_1hz_enriched,
)
from paddock.schemas import READING_PAGE

DOWNSAMPLES = ("raw", "1hz")
DEFAULT_LIMIT = 50_000
MAX_LIMIT = 500_000
READING_COLUMNS = [
    "session_id", "sensor_name", "ts", "t_seconds", "value", "avg_value", "min_value", "max_value",
]


class RejectedRequest(ValueError):
    """A request parameter outside its allowed values (never clamped)."""


def to_instant(bound) -> datetime | None:
    """A time bound as an aware UTC datetime; a bare date means its midnight."""
    if bound is None:
        return None
    if isinstance(bound, datetime):
        value = bound
    elif isinstance(bound, date):
        value = datetime(bound.year, bound.month, bound.day)
    else:
        text = str(bound).strip().replace("Z", "+00:00")
        value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def check_request(session_id, downsample="1hz", limit=DEFAULT_LIMIT, offset=0) -> None:
    if session_id is None:
        raise RejectedRequest("session_id is required")
    if downsample not in DOWNSAMPLES:
        raise RejectedRequest(f"downsample must be one of {DOWNSAMPLES}")
    if not isinstance(limit, int) or not 1 <= limit <= MAX_LIMIT:
        raise RejectedRequest(f"limit must be between 1 and {MAX_LIMIT}")
    if not isinstance(offset, int) or offset < 0:
        raise RejectedRequest("offset must be at least 0")


def list_sessions(catalog: DataFrame) -> DataFrame:
    """Every catalog row, oldest session first (ties by session id)."""
    return catalog.select(*CATALOG_COLUMNS).orderBy("started_at", "session_id")


def list_channels(channels: DataFrame, session_id: str) -> DataFrame:
    """One session's registered channels with specs and statistics, by name."""
    check_request(session_id)
    return channels.where(F.col("session_id") == session_id).orderBy("sensor_name")


def list_stats(stats: DataFrame, session_id: str, sensor: str | None = None) -> DataFrame:
    """One session's channel statistics, optionally one sensor, by name."""
    check_request(session_id)
    out = stats.where(F.col("session_id") == session_id)
    if sensor is not None:
        out = out.where(F.col("sensor_name") == sensor)
    return out.orderBy("sensor_name")


def _time_range(ts: Column, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(start))
    if end is not None:
        cond = cond & (ts <= F.lit(end))
    return cond


def filter_readings(
    readings: DataFrame,
    sessions: DataFrame,
    sensors: DataFrame,
    session_id: str,
    sensor: str | None = None,
    start=None,
    end=None,
    downsample: str = "1hz",
    rollup: DataFrame | None = None,
) -> DataFrame:
    """One session's raw or 1 Hz feed with the optional sensor and inclusive time filters.

    At 1 Hz the bounds test the bucket start. When no stored rollup is given
    the buckets are computed from the readings; the bounds are then turned
    into an equivalent range on `ts` (`ts >= start`, `ts < second(end) + 1 s`)
    so they prune the scan before aggregating.
    """
    check_request(session_id, downsample)
    start, end = to_instant(start), to_instant(end)
    raw = readings.where(F.col("session_id") == session_id)
    if sensor is not None:
        raw = raw.where(F.col("sensor_name") == sensor)
    if downsample == "raw":
        raw = raw.where(_time_range(F.col("ts"), start, end))
        feed = readings_enriched(raw, sessions, sensors)
    else:
        if rollup is None:
            pre = raw
            if start is not None:
                pre = pre.where(F.col("ts") >= F.lit(start))
            if end is not None:
                upper = F.date_trunc("second", F.lit(end)) + F.expr("INTERVAL 1 SECOND")
                pre = pre.where(F.col("ts") < upper)
            buckets = rollup_1hz(pre)
        else:
            buckets = rollup.where(F.col("session_id") == session_id)
            if sensor is not None:
                buckets = buckets.where(F.col("sensor_name") == sensor)
        buckets = buckets.where(_time_range(F.col("bucket"), start, end))
        feed = rollup_1hz_enriched(buckets, sessions, sensors)
    return feed.select(*READING_COLUMNS)


def count_readings(filtered: DataFrame) -> DataFrame:
    """Rows a filtered request matches, after the joins and before paging."""
    return filtered.agg(F.count(F.lit(1)).alias("total"))


def _page_order() -> list:
    return [
        F.col("sensor_name").asc(),
        F.col("ts").asc(),
        F.col("value").asc_nulls_first(),
    ]


def page_readings(filtered: DataFrame, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """One deterministic page ordered by sensor, time, then value (nulls first, NaN last).

    A later page counts the feed per sensor and hour first, and then sorts only
    those ranges that the page lies in.
    """
    check_request("", "raw", limit, offset)
    if offset:
        filtered, offset = _ranges_of_page(filtered, limit, offset)
    ordered = filtered.orderBy(*_page_order())
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def _ranges_of_page(
    filtered: DataFrame, limit: int, offset: int, range_micros: int = CHUNK_MICROS
) -> tuple[DataFrame, int]:
    """The part of the feed from the first to the last range that a page touches, and the page's offset in it.

    A range is a sensor's rows within `range_micros`; one session has few.
    """
    ranges = filtered.groupBy("sensor_name", time_chunk(F.col("ts"), range_micros).alias("chunk")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    so_far = Window.orderBy("sensor_name", "chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranges.withColumn("end", F.sum("n").over(so_far)).withColumn("start", F.col("end") - F.col("n"))
    touched = placed.where((F.col("start") < offset + limit) & (F.col("end") > offset))
    first, last = touched.agg(
        F.min_by(F.struct("sensor_name", "first_ts", "start"), "start"),
        F.max_by(F.struct("sensor_name", "last_ts"), "start"),
    ).first()
    if first is None:
        return filtered.limit(0), 0
    sensor, ts = F.col("sensor_name"), F.col("ts")
    after = (sensor > first["sensor_name"]) | (ts >= F.lit(first["first_ts"]))
    before = (sensor < last["sensor_name"]) | (ts <= F.lit(last["last_ts"]))
    within = sensor.between(first["sensor_name"], last["sensor_name"]) & after & before
    return filtered.where(within), offset - first["start"]


def readings_endpoint(
    readings: DataFrame,
    sessions: DataFrame,
    sensors: DataFrame,
    session_id: str,
    sensor: str | None = None,
    start=None,
    end=None,
    downsample: str = "1hz",
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """The readings request as one envelope row: echo, total, count and the page's rows.

    A rejected request gives no row. The total and the page come from one
    aggregation over the union of the filtered feed (counted) and the page
    (collected, then ordered inside the array), so no join is needed.
    """
    spark = readings.sparkSession
    try:
        check_request(session_id, downsample, limit, offset)
    except RejectedRequest:
        return spark.createDataFrame([], READING_PAGE)
    filtered = filter_readings(
        readings, sessions, sensors, session_id, sensor, start, end, downsample, rollup
    )
    page = page_readings(filtered, limit, offset)
    # Field order makes the array sort follow the page order: sensor, time, value.
    key = F.struct(
        F.col("sensor_name").alias("k_sensor"),
        F.col("ts").alias("k_ts"),
        F.col("value").alias("k_value"),
        F.struct(*READING_COLUMNS).alias("row"),
    )
    counted = filtered.select(F.lit(True).alias("counted"), F.lit(None).cast(key_type(page)).alias("entry"))
    paged = page.select(F.lit(False).alias("counted"), key.alias("entry"))
    agg = counted.unionByName(paged).agg(
        F.count_if(F.col("counted")).alias("total"),
        F.sort_array(F.collect_list("entry")).alias("entries"),
    )
    rows = F.transform(F.col("entries"), lambda e: e["row"])
    return agg.select(
        F.lit(session_id).alias("session_id"),
        F.lit(sensor).cast("string").alias("sensor"),
        F.lit(downsample).alias("downsample"),
        F.lit(limit).cast("int").alias("limit"),
        F.lit(offset).cast("int").alias("offset"),
        F.col("total"),
        F.size("entries").cast("int").alias("count"),
        rows.alias("rows"),
    )


def key_type(page: DataFrame) -> str:
    row = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in page.schema.fields)
    fields = {f.name: f.dataType.simpleString() for f in page.schema.fields}
    return (
        f"struct<k_sensor: {fields['sensor_name']}, k_ts: {fields['ts']}, "
        f"k_value: {fields['value']}, row: struct<{row}>>"
    )
