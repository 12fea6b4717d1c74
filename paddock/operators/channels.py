"""Compare channels that are sampled at different instants or rates."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.joins import bounded_broadcast, spread_by_key
from paddock.functions.windows import running_count, time_chunk, with_trailing_context
from paddock.session import shared_dir

SPEED, THROTTLE, MIXTURE = "Crank Speed", "Throttle Pos", "Lambda 1"
# Channel, side of the limit that is dangerous, and limit.
LOW_OIL_PRESSURE = (("Oil Press", "below", 1.5), (SPEED, "above", 4000.0))
# Ten minutes: the held values of one chunk of a session are made in memory.
HELD_CHUNK_MICROS = 600_000_000


def agreed_value(name: str = "value") -> Column:
    """The one value that all rows of a group have; null if they differ, a null counting as a value."""
    value = F.col(name)
    same = (F.count(value) == F.count(F.lit(1))) & (F.min(value) == F.max(value))
    return F.when(same, F.min(value))


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def _latest_rows(steps: np.ndarray, names: pa.ChunkedArray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct steps, and for each channel and step the row of its latest known value, or -1."""
    order, place = np.unique(steps, return_inverse=True)
    coded = names.combine_chunks().dictionary_encode()
    rows = np.full((len(coded.dictionary), len(order)), -1)
    rows[coded.indices.fill_null(0).to_numpy()[known], place[known]] = np.flatnonzero(known)
    latest = np.maximum.accumulate(np.where(rows >= 0, np.arange(len(order)), 0), axis=1)
    return order, np.take_along_axis(rows, latest, axis=1)


def _known(rows: pa.Table) -> np.ndarray:
    return pc.and_(pc.is_valid(rows["value"]), pc.is_valid(rows["sensor_name"])).to_numpy()


def _carried_into_chunks(lasts: pa.Table) -> pa.Table:
    """A session's latest entry of each channel before each chunk of time, from the last ones of every chunk."""
    order, rows = _latest_rows(lasts["chunk"].to_numpy(), lasts["sensor_name"], _known(lasts))
    channel, step = np.nonzero(rows[:, :-1] >= 0)
    found = lasts.take(pa.array(rows[channel, step]))
    return found.set_column(found.column_names.index("chunk"), "chunk", pa.array(order[step + 1]))


def _hold_in_chunk(cells: pa.Table, carried: pa.Table) -> pa.Table:
    """Every channel's latest entry at every instant of one chunk of a session."""
    entries = pa.concat_tables([carried, cells.select(carried.column_names)])
    steps = entries["ts"].cast(pa.int64()).to_numpy().copy()
    steps[: len(carried)] = np.iinfo(np.int64).min
    order, rows = _latest_rows(steps, entries["sensor_name"], _known(entries))
    if len(carried):
        order, rows = order[1:], rows[:, 1:]
    channel, step = np.nonzero(rows >= 0)
    found = entries.take(pa.array(rows[channel, step]))
    instants = pa.array(order[step]).cast(found["ts"].type)
    columns = [found["session_id"], found["sensor_name"], instants, found["value"], found["ts"]]
    return pa.table(columns, names=["session_id", "sensor_name", "ts", "value", "value_ts"])


def hold_channel_values(readings: DataFrame, chunk_micros: int = HELD_CHUNK_MICROS) -> DataFrame:
    """Every channel's latest value at every instant of its session.

    (session_id, sensor_name, ts, value, value_ts), from a channel's first
    non-null entry on. `value_ts` is the instant at which the value was read.
    Repeated rows count once; an instant with several values of a channel
    counts as not read. Values are looked up within a chunk of time, and what a
    chunk starts with comes from the last entries of those before it, so a long
    session is spread over many tasks. Readings are dealt out by session and
    chunk; the many more held values are made there and never shuffled.
    """
    chunked = readings.select("session_id", "sensor_name", "ts", "value").where("session_id IS NOT NULL AND ts IS NOT NULL")
    chunked = spread_by_key(chunked.withColumn("chunk", time_chunk(F.col("ts"), chunk_micros)), "session_id", "chunk")
    cells = chunked.groupBy("session_id", "chunk", "sensor_name", "ts").agg(agreed_value().alias("value"))

    last = F.max_by(F.struct("ts", "value"), F.when(F.col("value").isNotNull(), F.col("ts")))
    lasts = cells.groupBy("session_id", "chunk", "sensor_name").agg(last.alias("last"))
    lasts = lasts.select("session_id", "chunk", "sensor_name", "last.ts", "last.value")
    carried = lasts.groupBy("session_id").applyInArrow(_carried_into_chunks, lasts.schema)
    return (
        cells.groupBy("session_id", "chunk")
        .cogroup(carried.groupBy("session_id", "chunk"))
        .applyInArrow(
            _hold_in_chunk, "session_id string, sensor_name string, ts timestamp, value double, value_ts timestamp"
        )
    )


def engine_map(
    readings: DataFrame,
    sessions: DataFrame,
    speed: str = SPEED,
    throttle: str = THROTTLE,
    mixture: str = MIXTURE,
    speed_width: int = 500,
    throttle_width: int = 10,
) -> DataFrame:
    """The mixture channel over bins of engine speed and throttle opening, for each vehicle.

    A sample is an instant at which each of the three channels has one finite
    value. One aggregation lines the channels up, without joins. Bins are named
    by their lower bound, which belongs to them.
    """
    names = [speed, throttle, mixture]
    columns = {}
    for column, name in zip(("speed", "throttle", "mixture"), names):
        mine, value = F.col("sensor_name") == name, F.col("value")
        low, high = F.min(F.when(mine, value)), F.max(F.when(mine, value))
        known = F.count_if(mine & value.isNotNull()) == F.count_if(mine)
        finite = ~F.isnan(low) & (F.abs(low) != float("inf"))
        columns[column] = F.when(known & (low == high) & finite, low)
    samples = (
        readings.where(F.col("sensor_name").isin(names))
        .groupBy("session_id", "ts")
        .agg(*(value.alias(column) for column, value in columns.items()))
        .dropna(subset=list(columns))
    )
    vehicles = bounded_broadcast(sessions.select("session_id", "vehicle"))

    def lower_bound(column: str, width: int) -> Column:
        return (F.floor(F.col(column) / width) * width).cast("long")

    return (
        samples.join(vehicles, "session_id")
        .groupBy(
            "vehicle",
            lower_bound("speed", speed_width).alias("speed_bin"),
            lower_bound("throttle", throttle_width).alias("throttle_bin"),
        )
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("mixture").alias("avg_lambda"),
            F.min("mixture").alias("min_lambda"),
            F.max("mixture").alias("max_lambda"),
        )
    )


def engine_hours(
    readings: DataFrame, sessions: DataFrame, sensors: DataFrame, speed: str = SPEED, max_gap_micros: int = 1_000_000
) -> DataFrame:
    """Every vehicle's service book: running time, revolutions and overspeed per session and up to it.

    An instant's engine speed holds until the next one; a stretch longer than
    `max_gap_micros` is a pause and counts for nothing. Overspeed is time above
    the channel's `max_range`, null without one. Instants with several values
    or a value that is not finite are left out.
    """
    cells = readings.where(F.col("sensor_name") == speed).groupBy("session_id", "ts").agg(agreed_value().alias("rpm"))
    cells = cells.where(is_finite(F.col("rpm")))
    limits = sensors.where(F.col("sensor_name") == speed).agg(F.max("max_range")).first()
    limit = F.lit(limits[0]).cast("double")
    # Longer stretches count for nothing, so a chunk of time needs only the last `max_gap_micros` before it.
    by_time = Window.partitionBy("session_id", "_chunk").orderBy("ts")
    held = with_trailing_context(cells, "ts", max_gap_micros)
    micros = F.unix_micros("ts") - F.lag(F.unix_micros("ts")).over(by_time)
    held = held.withColumn("micros", micros).withColumn("rpm", F.lag("rpm").over(by_time)).where("not _context")
    seconds = F.when(F.col("micros") <= max_gap_micros, F.col("micros")) / 1e6

    def total(counts: Column, amount: Column) -> Column:
        return F.sum(F.when(counts & seconds.isNotNull(), amount).otherwise(0.0))

    running = F.col("rpm") > 0
    book = held.groupBy("session_id").agg(
        total(running, seconds).alias("running_s"),
        total(running, F.col("rpm") / 60 * seconds).alias("revolutions"),
        F.when(limit.isNotNull(), total(F.col("rpm") > limit, seconds)).alias("overspeed_s"),
    )
    so_far = Window.partitionBy("vehicle").orderBy("started_at", "session_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sessions.select("vehicle", "session_id", "started_at")
        .join(book, "session_id")
        .select(
            "vehicle", "session_id", "started_at", "running_s", "revolutions", "overspeed_s",
            F.sum("running_s").over(so_far).alias("total_running_s"),
            F.sum("revolutions").over(so_far).alias("total_revolutions"),
        )
    )


def condition_episodes(
    readings: DataFrame, conditions: tuple = LOW_OIL_PRESSURE, max_age_micros: int = 1_000_000
) -> DataFrame:
    """Stretches in which all `conditions` (channel, 'below' or 'above', limit) hold together.

    Each instant of a session is judged by its channels' latest values, none of
    them older than `max_age_micros`. An episode ends with the first instant that is
    not dangerous, or that comes more than `max_age_micros` later. `worst` has each
    channel's lowest value of the episode for 'below', the highest for 'above'.
    """
    if len({name for name, _, _ in conditions}) < len(conditions) or {side for _, side, _ in conditions} - {"below", "above"}:
        raise ValueError("each channel needs one condition, 'below' or 'above' a limit")
    conditions = sorted(conditions)
    # Other channels only add instants: without a name they are not held, and one row an instant is left of them.
    judged = F.when(F.col("sensor_name").isin([name for name, _, _ in conditions]), F.col("sensor_name"))
    held = hold_channel_values(readings.withColumn("sensor_name", judged))
    value, fresh = F.col("value"), F.unix_micros("ts") - F.unix_micros("value_ts") <= max_age_micros
    beyond = F.lit(False)
    for name, side, limit in conditions:
        crossed = value < limit if side == "below" else value > limit
        beyond = beyond | ((F.col("sensor_name") == name) & crossed)
    values = [F.max(F.when(F.col("sensor_name") == name, value)).alias(f"_{i}") for i, (name, _, _) in enumerate(conditions)]
    danger = F.count_if(beyond & ~F.isnan(value) & fresh) == len(conditions)
    shared_dir(readings.sparkSession)
    # Read several times below; the values would be held anew each time.
    instants = held.groupBy("session_id", "ts").agg(danger.alias("danger"), *values).checkpoint()

    by_time = Window.partitionBy("session_id", "_chunk").orderBy("ts")
    near = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(by_time)) <= max_age_micros
    goes_on = F.coalesce(F.lag("danger").over(by_time) & near, F.lit(False))
    marked = with_trailing_context(instants, "ts", max_age_micros).withColumn("starts", ~goes_on)
    dangerous = marked.where("danger and not _context").drop("_chunk", "_context")
    worst = []
    for i, (name, side, _) in enumerate(conditions):
        worst += [F.lit(name), (F.min if side == "below" else F.max)(f"_{i}")]
    return (
        running_count(dangerous, ["session_id"], "starts", out="episode")
        .groupBy("session_id", "episode")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("samples"),
            F.create_map(*worst).alias("worst"),
        )
        .drop("episode")
    )
