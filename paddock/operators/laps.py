"""Laps from the segment times a logger stores with each session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.joins import bounded_broadcast
from paddock.operators.channels import agreed_value, is_finite
from paddock.operators.quality import out_of_range, with_bounds
from paddock.operators.views import value_stats

# A lap time as the logger writes it: [h:]m:ss.fff or plain seconds.
_LAP = "^\\s*(?:(?:([0-9]+):)?([0-9]+):)?([0-9]+(?:\\.[0-9]*)?)\\s*$"
# A whole list of lap times in minutes and seconds.
_TIMED = "\\A[0-9]+:[0-9]+(\\.[0-9]+)?(,[0-9]+:[0-9]+(\\.[0-9]+)?)*\\z"


def lap_seconds(text: Column) -> Column:
    hours = F.coalesce(F.regexp_extract(text, _LAP, 1).try_cast("double"), F.lit(0.0))
    minutes = F.coalesce(F.regexp_extract(text, _LAP, 2).try_cast("double"), F.lit(0.0))
    seconds = F.regexp_extract(text, _LAP, 3).try_cast("double")
    return F.when(text.rlike(_LAP), hours * 3600 + minutes * 60 + seconds)


def session_laps(sessions: DataFrame) -> DataFrame:
    """One row per session and lap: lap number, start, end and duration.

    Laps follow each other from the session start; a lap time that does not
    parse ends the lap list of that session.
    """
    split = sessions.where(F.col("segment_times").isNotNull()).select(
        "session_id",
        "started_at",
        F.transform(F.split("segment_times", ","), lap_seconds).alias("_laps"),
    )
    _first_null = F.array_position(F.transform("_laps", lambda x: x.isNull()), True)
    valid = split.withColumn(
        "_laps",
        F.slice(
            "_laps",
            1,
            F.when(_first_null > 0, _first_null - 1).otherwise(F.size("_laps")).cast("int"),
        ),
    )
    micros = F.transform("_laps", lambda x: F.round(x * 1_000_000).cast("long"))
    ends = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_laps"), F.lit(1))),
        lambda i: F.aggregate(F.slice("_us", 1, i), F.lit(0).cast("long"), lambda a, b: a + b),
    )
    with_ends = valid.withColumn("_us", micros).withColumn("_ends", ends).where(F.size("_laps") > 0)
    return with_ends.select(
        "session_id",
        "started_at",
        F.posexplode(F.arrays_zip(F.col("_laps").alias("lap_seconds"), F.col("_ends").alias("end_us"))),
    ).select(
        "session_id",
        (F.col("pos") + 1).cast("int").alias("lap"),
        F.timestamp_add(
            "MICROSECOND", F.col("col.end_us") - F.round(F.col("col.lap_seconds") * 1_000_000).cast("long"),
            F.col("started_at"),
        ).alias("lap_start"),
        F.timestamp_add("MICROSECOND", F.col("col.end_us"), F.col("started_at")).alias("lap_end"),
        F.col("col.lap_seconds").alias("lap_seconds"),
    )


def place_in_laps(readings: DataFrame, laps: DataFrame) -> DataFrame:
    """Readings of the sessions in `laps` with their lap number, null outside every lap.

    Each reading is placed in the lap whose [start, end) holds it by comparing
    against the session's lap ends (at most a few dozen), carried as one
    array per session, so no range join is needed.
    """
    bounds = laps.groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct("lap", "lap_start", "lap_end"))).alias("_laps")
    )
    holds = F.filter("_laps", lambda l: (F.col("ts") >= l["lap_start"]) & (F.col("ts") < l["lap_end"]))
    return (
        readings.join(bounded_broadcast(bounds), "session_id")
        .withColumn("lap", F.try_element_at(F.transform(holds, lambda l: l["lap"]), F.lit(1)))
        .drop("_laps")
    )


def lap_channel_stats(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """Per session, lap and channel: lap bounds and the lap's row count, mean, min, max."""
    laps = session_laps(sessions)
    placed = place_in_laps(readings, laps)
    stats = (
        placed.where(F.col("lap").isNotNull())
        .groupBy("session_id", "lap", "sensor_name")
        .agg(F.count(F.lit(1)).alias("n"), *value_stats())
    )
    return stats.join(laps, ["session_id", "lap"]).select(
        "session_id", "lap", "lap_start", "lap_end", "lap_seconds", "sensor_name",
        "n", "avg_value", "min_value", "max_value",
    )


def timed_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions whose list of lap times is whole: minutes and seconds throughout."""
    return sessions.where(F.col("segment_times").rlike(_TIMED))


def lap_channel_compare(
    sessions: DataFrame, readings: DataFrame, session_a: str | None = None, session_b: str | None = None
) -> DataFrame:
    """Two sessions' channel statistics side by side, one row per lap number and channel.

    By default the two sessions with laps that have the most readings are
    compared, the larger as `a`. A session whose list of lap times holds
    anything but times has no laps. A side without readings in a lap has `n` 0
    and null statistics.
    """
    timed = timed_sessions(sessions)
    if session_a is None or session_b is None:
        sizes = readings.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
        largest = timed.join(sizes, "session_id", "left").orderBy(F.coalesce("n", F.lit(0)).desc(), "session_id")
        others = [row.session_id for row in largest.select("session_id").take(3) if row.session_id not in (session_a, session_b)]
        session_a = session_a if session_a is not None else next(iter(others), None)
        session_b = session_b if session_b is not None else next((other for other in others if other != session_a), None)
    pair = F.col("session_id").isin(session_a, session_b)
    racers = {row.session_id: row.racer for row in sessions.where(pair).select("session_id", "racer").collect()}
    stats = lap_channel_stats(timed.where(pair), readings.where(pair))

    def side(session: str | None, name: str) -> DataFrame:
        columns = {"n": "n", "avg_value": "avg", "min_value": "min", "max_value": "max"}
        renamed = [F.col(column).alias(f"{short}_{name}") for column, short in columns.items()]
        return stats.where(F.col("session_id") == F.lit(session)).select("lap", "sensor_name", *renamed)

    both = side(session_a, "a").join(side(session_b, "b"), ["lap", "sensor_name"], "full")
    columns = ["lap", "sensor_name"]
    columns += [F.lit(racers.get(s)).cast("string").alias(f"racer_{name}") for s, name in ((session_a, "a"), (session_b, "b"))]
    for name in "ab":
        columns += [F.coalesce(f"n_{name}", F.lit(0)).alias(f"n_{name}"), f"avg_{name}", f"min_{name}", f"max_{name}"]
    return both.select(*columns)


def lap_time_loss(
    sessions: DataFrame, readings: DataFrame, sensors: DataFrame, speed: str = "GPS Speed", step: int = 10
) -> DataFrame:
    """How much later each lap reaches every `step` metres than its session's fastest lap.

    Distance is the integral of the speed channel (km/h) over the lap's
    instants with one finite value inside the channel's advisory range;
    negative speeds count as standing still. The fastest lap is the one with
    the shortest listed time among those recorded to their end, or among all if
    none is. (session_id, lap, distance_m, time_s, loss_s), for distances that
    both laps reach.
    """
    cells = readings.where(F.col("sensor_name") == speed).groupBy("session_id", "sensor_name", "ts")
    cells = with_bounds(cells.agg(agreed_value().alias("value")).where(is_finite(F.col("value"))), sensors)
    cells = cells.where(~F.coalesce(out_of_range(F.col("value"), F.col("min_range"), F.col("max_range")), F.lit(False)))
    laps = session_laps(timed_sessions(sessions))
    placed = place_in_laps(cells.select("session_id", "ts", F.greatest("value", F.lit(0.0)).alias("speed")), laps)

    ends = placed.groupBy("session_id", "lap").agg(F.max("ts").alias("last"))
    ends = ends.withColumn("last", F.max("last").over(Window.partitionBy("session_id")))
    order = F.struct((F.col("last") < F.col("lap_end")).alias("cut_short"), "lap_seconds", "lap")
    fastest = ends.join(laps, ["session_id", "lap"]).groupBy("session_id").agg(F.min(order)["lap"].alias("fastest"))

    by_time = Window.partitionBy("session_id", "lap").orderBy("ts")
    micros = F.unix_micros("ts")
    moved = (F.col("speed") + F.lag("speed").over(by_time)) / 2 / 3.6 * (micros - F.lag(micros).over(by_time)) / 1e6
    track = (
        placed.where("lap is not null")
        .withColumn("moved", F.coalesce(moved, F.lit(0.0)))
        .withColumn("to_m", F.sum("moved").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("to_s", (micros - F.first(micros).over(by_time)) / 1e6)
        .withColumn("from_m", F.lag("to_m").over(by_time))
        .withColumn("from_s", F.lag("to_s").over(by_time))
    )
    # The marks that lie after the instant before and not after this one; the first instant is at mark 0.
    low = F.coalesce(F.floor(F.col("from_m") / step) + 1, F.lit(0)).cast("long")
    high = F.floor(F.col("to_m") / step).cast("long")
    marks = track.withColumn("mark", F.explode(F.when(low <= high, F.sequence(low, high))))
    share = (F.col("mark") * step - F.col("from_m")) / (F.col("to_m") - F.col("from_m"))
    time = F.coalesce(F.col("from_s") + share * (F.col("to_s") - F.col("from_s")), F.lit(0.0))
    points = marks.select("session_id", "lap", (F.col("mark") * step).alias("distance_m"), time.alias("time_s"))
    best = F.max(F.when(F.col("lap") == F.col("fastest"), F.col("time_s")))
    return (
        points.join(fastest, "session_id")
        .withColumn("best", best.over(Window.partitionBy("session_id", "distance_m")))
        .where("best is not null")
        .select("session_id", "lap", "distance_m", "time_s", (F.col("time_s") - F.col("best")).alias("loss_s"))
    )
