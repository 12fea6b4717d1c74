"""Run a Python function over a DataFrame in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARROW = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
}


def text_bytes(name: str) -> Column:
    """A text column as UTF-8 bytes; null reads as empty."""
    return F.coalesce(F.col(f"`{name}`").cast("binary"), F.lit(b""))


def sliced(batches: Iterable[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about `max_bytes`, whatever the number of rows that Spark put into one."""
    for batch in batches:
        step = max(1, batch.num_rows * max_bytes // max(max_bytes, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_columns(
    df: DataFrame, run: Callable[[Iterable[list[list]]], Iterator[list]], schema: str, max_bytes: int = 4 << 20
) -> DataFrame:
    """Map batches of columns (Python lists) to batches of columns.

    `run` gets an iterator over batches, so it can set up once for each task.
    A batch is handed on in slices of about `max_bytes`. `schema` is DDL of the
    types in `ARROW`.
    """
    fields = [part.split() for part in schema.split(",")]
    types = pa.schema([(name, ARROW[kind]) for name, kind in fields])

    def task(batches):
        for columns in run([column.to_pylist() for column in batch.columns] for batch in sliced(batches, max_bytes)):
            columns = columns or [[] for _ in types]  # a batch without results
            arrays = [pa.array(column, type=field.type) for column, field in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema=types)
        pa.default_memory_pool().release_unused()  # the Python process lives on for other tasks

    return df.mapInArrow(task, schema)
