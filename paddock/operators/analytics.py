"""Session and channel analytics over the stored readings.

Aggregates are pre-computed per (session, channel) before joining with
dimension tables, so joins see one row per group instead of one per reading.
Time-ordered work (gaps, stints, episodes, rolling means) is partitioned by
group *and* time chunk (see `paddock.functions.windows`) so a long session
never lands in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.joins import bounded_broadcast
from paddock.functions.timefmt import utc_day
from paddock.functions.windows import previous_instant, running_count, with_trailing_context
from paddock.operators.quality import bounded_specs, out_of_range, registered_names, with_bounds
from paddock.operators.views import has_signal


def _seconds(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def channel_profile(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per session and channel: rows, value sums and extremes, time span, out-of-range rows."""
    return (
        with_bounds(readings, sensors)
        .groupBy("session_id", "sensor_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("value").alias("n_values"),
            F.sum("value").alias("sum_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(out_of_range(F.col("value"), F.col("min_range"), F.col("max_range"))).alias(
                "out_of_range"
            ),
        )
    )


def session_overview(
    sessions: DataFrame, readings: DataFrame, sensors: DataFrame, log: DataFrame
) -> DataFrame:
    """One health line per stored session."""
    names = registered_names(sensors).withColumn("_registered", F.lit(True))
    per_channel = channel_profile(readings, sensors).join(names, "sensor_name", "left")
    registered = F.col("_registered").isNotNull()
    per_session = per_channel.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("channels"),
        F.count_if(~registered).alias("unknown_channels"),
        F.count_if(registered & ~has_signal()).alias("dead_channels"),
        F.sum("n").alias("readings"),
        F.sum("out_of_range").alias("out_of_range"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    loads = log.groupBy("session_id").agg(F.count(F.lit(1)).alias("loads"))
    zero = F.lit(0).cast("long")
    return (
        sessions.select("session_id", "vehicle", "started_at")
        .join(per_session, "session_id", "left")
        .join(loads, "session_id", "left")
        .select(
            "session_id",
            "vehicle",
            "started_at",
            *[
                F.coalesce(F.col(c), zero).cast("long").alias(c)
                for c in ("channels", "unknown_channels", "dead_channels", "readings", "out_of_range")
            ],
            "first_ts",
            "last_ts",
            F.coalesce(F.col("loads"), zero).alias("loads"),
        )
    )


def dead_channels(channels: DataFrame) -> DataFrame:
    """Registered channels reading exactly zero throughout a session."""
    return channels.where(F.col("has_signal") == F.lit(False)).select("session_id", "sensor_name", "n")


def sample_gaps(readings: DataFrame, min_gap_seconds: float = 1.0) -> DataFrame:
    """Consecutive distinct instants of a channel more than `min_gap_seconds` apart."""
    instants = readings.select("session_id", "sensor_name", "ts").distinct()
    keyed = previous_instant(instants, ["session_id", "sensor_name"])
    gap_us = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))
    return keyed.where(
        F.col("prev_ts").isNotNull() & (gap_us > F.lit(int(round(min_gap_seconds * 1_000_000))))
    ).select(
        "session_id",
        "sensor_name",
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (gap_us / F.lit(1_000_000.0)).alias("gap_seconds"),
    )


def session_stints(readings: DataFrame, max_pause_seconds: float = 10.0) -> DataFrame:
    """Split each session's instants into stints at pauses longer than `max_pause_seconds`."""
    instants = readings.groupBy("session_id", "ts").agg(F.count(F.lit(1)).alias("rows"))
    keyed = previous_instant(instants, ["session_id"])
    pause_us = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))
    flagged = keyed.withColumn(
        "_new",
        F.col("prev_ts").isNull() | (pause_us > F.lit(int(round(max_pause_seconds * 1_000_000)))),
    )
    numbered = running_count(flagged, ["session_id"], "_new", out="stint")
    return numbered.groupBy("session_id", "stint").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("samples"),
        F.sum("rows").alias("readings"),
    ).select(
        "session_id", F.col("stint").cast("int").alias("stint"), "start_ts", "end_ts", "samples", "readings"
    )


def session_coverage(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """Time span, distinct instants and share of expected samples per recorded session."""
    instants = (
        readings.select("session_id", "ts")
        .distinct()
        .groupBy("session_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("samples"),
        )
    )
    channels = (
        readings.select("session_id", "sensor_name")
        .distinct()
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("channels"))
    )
    expected = (F.col("sample_rate_hz").cast("long") * F.col("duration_s").cast("long")).alias(
        "expected"
    )
    base = sessions.select("session_id", expected).dropDuplicates(["session_id"])
    joined = base.join(instants, "session_id").join(channels, "session_id")
    return joined.select(
        "session_id",
        "first_ts",
        "last_ts",
        "samples",
        "channels",
        "expected",
        F.when(F.col("expected") != 0, F.col("samples") / F.col("expected").cast("double")).alias(
            "completeness"
        ),
    )


def daily_reading_volume(readings: DataFrame) -> DataFrame:
    """Readings and distinct channels per UTC day and session."""
    return (
        readings.withColumn("day", utc_day(F.col("ts")))
        .groupBy("day", "session_id", "sensor_name")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("day", "session_id")
        .agg(F.sum("c").alias("readings"), F.count(F.lit(1)).alias("sensors"))
    )


def vehicle_channel_summary(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per vehicle and channel: sessions, rows, mean, min and max.

    Readings are reduced per (session, channel) first; the join with sessions
    then sees one row per group. Sums carry NaN and opposite infinities to the
    mean exactly as a direct average would.
    """
    per = readings.groupBy("session_id", "sensor_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("value").alias("n_values"),
        F.sum("value").alias("sum_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    vehicles = sessions.select("session_id", "vehicle").dropDuplicates(["session_id"])
    return (
        per.join(vehicles, "session_id")
        .groupBy("vehicle", "sensor_name")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("n").alias("n"),
            F.try_divide(F.sum("sum_value"), F.sum("n_values").cast("double")).alias("avg_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def top_sessions_per_channel(readings: DataFrame, sensors: DataFrame, k: int = 3) -> DataFrame:
    """For each registered channel, the k sessions with the highest peak value.

    The rank filter lets Spark apply a per-partition group limit before the
    window's shuffle, so only k candidates per channel and task move.
    """
    peaks = (
        readings.where(F.col("value").isNotNull() & ~F.isnan("value"))
        .join(registered_names(sensors), "sensor_name")
        .groupBy("sensor_name", "session_id")
        .agg(F.max("value").alias("peak"))
    )
    w = Window.partitionBy("sensor_name").orderBy(F.col("peak").desc(), F.col("session_id").asc())
    return (
        peaks.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sensor_name", F.col("rank").cast("int"), "session_id", "peak")
    )


def rolling_channel_mean(readings: DataFrame, window_seconds: float = 5.0) -> DataFrame:
    """Trailing mean over (ts - window, ts] per session and channel, repeats included."""
    window_us = int(round(window_seconds * 1_000_000))
    chunked = with_trailing_context(readings, "ts", window_us).withColumn("_us", F.unix_micros("ts"))
    w = (
        Window.partitionBy("session_id", "sensor_name", "_chunk")
        .orderBy("_us")
        .rangeBetween(-(window_us - 1), 0)
    )
    return (
        chunked.withColumn("rolling_mean", F.avg("value").over(w))
        .withColumn("rolling_n", F.count("value").over(w))
        .where(~F.col("_context"))
        .select("session_id", "sensor_name", "ts", "value", "rolling_mean", "rolling_n")
    )


def pivot_session_wide(readings: DataFrame, session_id: str) -> DataFrame:
    """One session's readings as one row per instant with a channel -> value map.

    A name with different values at one instant (NaN equal to NaN, null its
    own value) gets a null entry.
    """
    one = readings.where(F.col("session_id") == session_id)
    per_value = one.groupBy("session_id", "ts", "sensor_name", "value").agg(F.lit(1).alias("_x"))
    per_name = per_value.groupBy("session_id", "ts", "sensor_name").agg(
        F.count(F.lit(1)).alias("_values"), F.first("value").alias("_value")
    )
    entry = F.struct(
        F.col("sensor_name").alias("key"),
        F.when(F.col("_values") == 1, F.col("_value")).alias("value"),
    )
    return per_name.groupBy("session_id", "ts").agg(
        F.map_from_entries(F.collect_list(entry)).alias("channel_values")
    )


def sensor_usage(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Every registered or observed channel name: sessions, rows, first and last seen."""
    observed = (
        readings.groupBy("sensor_name", "session_id")
        .agg(F.count(F.lit(1)).alias("c"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .groupBy("sensor_name")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("c").alias("readings"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    registry = sensors.select("sensor_name", F.lit(True).alias("registered")).distinct()
    return observed.join(registry, "sensor_name", "full").select(
        "sensor_name",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        "first_ts",
        "last_ts",
    )


def channel_quantiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 of each channel's non-null, non-NaN values per session.

    `percentile_approx` keeps a bounded sketch per group (relative rank error
    1/accuracy) and merges partial sketches, so no group is collected whole.
    """
    probs = F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))
    agg = (
        readings.where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("session_id", "sensor_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("value", probs, accuracy).alias("_p"),
        )
    )
    return agg.select(
        "session_id",
        "sensor_name",
        "n",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p95"),
        F.col("_p")[2].alias("p99"),
    )


def distinct_sessions_per_sensor_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct sessions per channel."""
    return readings.groupBy("sensor_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("session_id", rsd).alias("sessions_approx"),
    )


def out_of_range_episodes(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Runs of consecutive out-of-range instants per bounded channel, with the worst value.

    The worst value is the one farthest beyond the bound it breaks; the
    comparison key is (distance, value), so ties take the larger value and an
    infinity is farthest.
    """
    v, lo, hi = F.col("value"), F.col("min_range"), F.col("max_range")
    bounded = readings.join(bounded_broadcast(bounded_specs(sensors)), "sensor_name")
    oor = F.coalesce(out_of_range(v, lo, hi), F.lit(False))
    worst = F.when(oor, F.struct(F.when(v < lo, lo - v).otherwise(v - hi).alias("d"), v.alias("v")))
    instants = bounded.groupBy("session_id", "sensor_name", "ts").agg(
        F.max(oor).alias("_oor"), F.max(worst).alias("_worst")
    )
    keys = ["session_id", "sensor_name"]
    numbered = running_count(instants.withColumn("_in", ~F.col("_oor")), keys, "_in", out="_grp")
    return (
        numbered.where(F.col("_oor"))
        .groupBy(*keys, "_grp")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("samples"),
            F.max("_worst").alias("_worst"),
        )
        .select(*keys, "start_ts", "end_ts", "samples", F.col("_worst.v").alias("worst_value"))
    )


def channel_correlation(
    readings: DataFrame, first: str = "Throttle Pos", second: str = "Crank Speed"
) -> DataFrame:
    """Per session, the Pearson correlation of two channels over their shared instants.

    A channel's value at an instant is the mean of its finite values there
    (null, NaN and infinite readings are left out). Sessions where both
    channels have a value at some instant give a row; `n` counts those
    instants and `correlation` is null below two instants or when either
    channel is constant over them. Both sides are aggregated per (session,
    instant) before the join, so the join sees one row per instant and side.
    """
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < F.lit(float("inf")))

    def channel(name: str, alias: str) -> DataFrame:
        return (
            readings.where((F.col("sensor_name") == name) & finite)
            .groupBy("session_id", "ts")
            .agg(F.avg("value").alias(alias))
        )

    pairs = channel(first, "x").join(channel(second, "y"), ["session_id", "ts"])
    stats = pairs.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("_cov"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("y").alias("_sy"),
    )
    # Guarded division: a constant channel has no correlation (ANSI `corr`
    # would raise on it).
    usable = (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return stats.select(
        "session_id",
        F.lit(first).alias("first_channel"),
        F.lit(second).alias("second_channel"),
        "n",
        F.when(usable, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))).alias("correlation"),
    )
