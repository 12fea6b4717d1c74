"""Join and grouping helpers: broadcast only what is proven small, keep each task's share of keys small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (the sensor registry, a batch's file list, a session's
# chosen parameters) are broadcast when they hold at most this many rows.
BROADCAST_MAX_ROWS = 200_000
# Rows that one task groups by a key that hardly repeats: each adds an entry to its hash table.
ROWS_PER_TASK = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast when it has at most `max_rows` rows.

    The check reads at most `max_rows + 1` rows. A larger side is returned
    unchanged and Spark plans a shuffle join for it (with AQE able to switch
    to a broadcast or split skewed partitions at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def never_broadcast(df: DataFrame) -> DataFrame:
    """Mark `df` for a sort-merge join.

    Spark's size estimate leaves out the rows that `explode` adds, so an exploded
    side many times the broadcast limit would otherwise still be gathered in the driver.
    """
    return df.hint("merge")


def spread_by_key(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal rows over tasks by key, to group them by a key that most rows have to themselves.

    The number of tasks follows the number of rows, so none holds more keys when
    the table grows, and no hash table is built before the shuffle, where it
    would hardly save a row. `df` is counted first, which is cheap for stored tables.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows_per_task + 1)
    return df.repartition(tasks, *keys)
