"""Time-ordered window work that stays parallel when one group is huge.

A channel of a long session can hold a large share of all readings. Ordering
it inside one window partition would put that share into one task, so these
helpers partition by the group keys *and* a fixed time chunk, and stitch the
chunk borders together through a per-chunk summary (one row per group and
chunk) that is tiny next to the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One hour of microseconds: 72,000 instants of a 20 Hz channel per task slice.
CHUNK_MICROS = 3_600_000_000


def time_chunk(ts: Column, chunk_micros: int = CHUNK_MICROS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(chunk_micros)).cast("long")


def previous_instant(
    instants: DataFrame, keys: list[str], ts: str = "ts", chunk_micros: int = CHUNK_MICROS
) -> DataFrame:
    """Add `prev_ts`, the previous instant of the same group, to distinct instants.

    Within a chunk this is a `lag`; the first instant of a chunk takes the
    last instant of the nearest earlier non-empty chunk of its group.
    """
    chunked = instants.withColumn("_chunk", time_chunk(F.col(ts), chunk_micros))
    inner = chunked.withColumn(
        "_prev_in_chunk", F.lag(ts).over(Window.partitionBy(*keys, "_chunk").orderBy(ts))
    )
    last = chunked.groupBy(*keys, "_chunk").agg(F.max(ts).alias("_last"))
    border = last.withColumn(
        "_prev_chunk_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk"))
    ).drop("_last")
    # The border summary is derived from all instants: counting it up front
    # would compute it twice, so AQE sizes it at run time and broadcasts it
    # when small.
    joined = inner.join(border, [*keys, "_chunk"], "left")
    return joined.withColumn(
        "prev_ts", F.coalesce(F.col("_prev_in_chunk"), F.col("_prev_chunk_last"))
    ).drop("_prev_in_chunk", "_prev_chunk_last", "_chunk")


def running_count(
    df: DataFrame,
    keys: list[str],
    flag: str,
    ts: str = "ts",
    out: str = "running",
    chunk_micros: int = CHUNK_MICROS,
) -> DataFrame:
    """Add `out`: how many rows of the same group up to and including this one
    (in `ts` order, `ts` unique per group) have `flag` true."""
    one = F.col(flag).cast("long")
    chunked = df.withColumn("_chunk", time_chunk(F.col(ts), chunk_micros))
    within = chunked.withColumn(
        "_within",
        F.sum(one).over(
            Window.partitionBy(*keys, "_chunk")
            .orderBy(ts)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = chunked.groupBy(*keys, "_chunk").agg(F.sum(one).alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_total").over(
                Window.partitionBy(*keys)
                .orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_total")
    joined = within.join(offsets, [*keys, "_chunk"], "left")
    return joined.withColumn(out, F.col("_within") + F.col("_offset")).drop(
        "_within", "_offset", "_chunk"
    )


def with_trailing_context(
    df: DataFrame, ts: str, window_micros: int, chunk_micros: int = CHUNK_MICROS
) -> DataFrame:
    """Assign rows to time chunks for a trailing window of `window_micros`.

    Adds `_chunk` and `_context`. Each row appears in its own chunk, and rows
    within `window_micros` of their chunk's end appear again in the next chunk
    flagged `_context`, so a trailing window evaluated per chunk sees every
    row it needs. Callers drop the context rows afterwards.
    """
    chunk = max(chunk_micros, 2 * window_micros)
    us = F.unix_micros(F.col(ts))
    own = F.floor(us / F.lit(chunk)).cast("long")
    base = df.withColumn("_chunk", own).withColumn("_context", F.lit(False))
    tail = (
        df.where(us - F.floor(us / F.lit(chunk)).cast("long") * F.lit(chunk) >= F.lit(chunk - window_micros))
        .withColumn("_chunk", own + 1)
        .withColumn("_context", F.lit(True))
    )
    return base.unionByName(tail)
