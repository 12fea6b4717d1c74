"""Read embedding columns: which vectors count, and their values in double precision."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is not null or zero and holds only finite numbers."""
    vector = F.col(f"`{vector_col}`")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return df.where(vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0))


def matrix(vectors: list[list[float]], width: int) -> np.ndarray:
    """Rows of doubles; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out
