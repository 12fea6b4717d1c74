"""Group vectors of one label that point in nearly the same direction.

An inverted multi-index holds the vectors: each half of a unit vector has a
codebook of its own, and pairs of codewords form the cells of a grid. A vector
visits cells from the nearest on, walking both codebooks in order of nearness at
once, so the rest of the grid is never looked at. How far it lies from the border of a
codeword's region bounds from below how far any vector in there is, in either
half; once the two bounds together exceed the distance that the wanted cosine
allows, no further cell can hold a link, so the visit ends with all links found.
`reach` below 1 ends it sooner for less work and nearly full recall.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.graph import connected_components
from paddock.functions.joins import bounded_broadcast
from paddock.llm.batches import sliced
from paddock.llm.vectors import matrix, usable
from paddock.session import fresh_dir

CELL_ROWS = 100
BLOCK_ROWS = 1024


def codebook(half: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Codewords of one half by k-means."""
    words = half[np.random.default_rng(1).permutation(len(half))[:size]]
    for _ in range(rounds):
        near = distances(half, words).argmin(axis=1)
        sums = np.zeros_like(words)
        np.add.at(sums, near, half)
        counts = np.bincount(near, minlength=len(words))[:, None]
        words = np.where(counts > 0, sums / np.maximum(counts, 1), words)
    return words


def distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all codewords."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ words.T + (words**2).sum(1), 0)


def border_bounds(points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's codeword, and squared lower bounds of its distance to all codewords' regions."""
    squared = distances(points, words)
    home = squared.argmin(axis=1)
    apart = np.sqrt(distances(words, words))[home]
    gap = squared - squared.min(axis=1)[:, None]
    bound = np.divide(gap, 2 * apart, out=np.zeros_like(gap), where=apart > 1e-9)
    return home, bound**2


def nearest_cells(low: np.ndarray, high: np.ndarray, furthest: float) -> Iterator[tuple[int, int]]:
    """Cells of the grid by the sum of their two bounds, smallest first, up to `furthest`."""
    first, second = np.argsort(low, kind="stable").tolist(), np.argsort(high, kind="stable").tolist()
    agenda = [(low[first[0]] + high[second[0]], 0, 0)]
    while agenda and agenda[0][0] <= furthest:
        _, i, j = heapq.heappop(agenda)
        yield first[i], second[j]
        if j + 1 < len(second):
            heapq.heappush(agenda, (low[first[i]] + high[second[j + 1]], i, j + 1))
        if not j and i + 1 < len(first):
            heapq.heappush(agenda, (low[first[i + 1]] + high[second[0]], i + 1, 0))


def block_links(queries: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, row_ids: np.ndarray, cosine: float):
    """Links between two blocks of unit vectors: counts of the queries, and a smallest set of edges joining all linked."""
    linked = (queries @ rows.T >= cosine) & (query_ids[:, None] != row_ids)
    a, b = np.nonzero(linked)
    b = b + len(queries)
    labels = np.arange(len(queries) + len(rows))
    while len(a):
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == low).all() and (labels[b] == low).all():
            break
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        labels = labels[labels]
    ids = np.concatenate([query_ids, row_ids])
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return linked.sum(axis=1), ids[moved], ids[labels[moved]]


def near_duplicate_vectors(
    df: DataFrame,
    cosine: float = 0.98,
    reach: float = 1.0,
    sample_rows: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row for each id in `df`.

    Vectors link when their labels are equal and not null and their cosine is
    at least `cosine`. Null and zero vectors, and those with null or non-finite
    numbers, link with nothing. Of rows with one id the smallest (label,
    vector) counts. The codebooks are fitted on up to `sample_rows` vectors;
    all are indexed. Cells with many vectors are compared in blocks.
    """
    spark = df.sparkSession
    picked = F.struct(F.col(f"`{label_col}`").alias("label"), F.col(f"`{vector_col}`").alias("vector"))
    rows = df.groupBy(F.col(f"`{id_col}`").cast("long").alias("vec_id")).agg(F.min(picked).alias("row"))
    rows = rows.select("vec_id", "row.label", F.col("row.vector").cast("array<double>").alias("vector"))
    stored = fresh_dir(spark, "vectors")
    rows.write.parquet(stored)
    rows = spark.read.parquet(stored)
    live = usable(rows, "vector").where("label is not null and vec_id is not null")
    n, labels, width = live.agg(F.count(F.lit(1)), F.approx_count_distinct("label"), F.max(F.size("vector"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")).withColumn(
            "kept", F.lit(True)
        )
    width, half = max(2, width), max(2, width) // 2
    sample = live.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("vector").toPandas()["vector"]
    sample = matrix(list(sample), width)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    size = int(min(np.ceil(np.sqrt(n / labels / CELL_ROWS)), max(1, len(sample) // 20)))
    books = codebook(sample[:, :half], size), codebook(sample[:, half:], size)
    furthest = (2 - 2 * cosine) * reach**2 + 1e-9

    def visits(batches):
        for batch in sliced(batches):
            units = matrix(batch["vector"].to_pylist(), width)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            (first, low), (second, high) = border_bounds(units[:, :half], books[0]), border_bounds(units[:, half:], books[1])
            cells = [list(nearest_cells(*bounds, furthest)) for bounds in zip(low, high)]
            row = np.repeat(np.arange(len(units)), [len(visited) for visited in cells])
            cell = np.array([i * len(books[1]) + j for visited in cells for i, j in visited], dtype=np.int64)
            home = (first * len(books[1]) + second)[row] == cell
            packed = np.array([unit.tobytes() for unit in units], dtype=object)
            columns = [batch["vec_id"].take(pa.array(row)), batch["label"].take(pa.array(row)), pa.array(cell, pa.int64())]
            columns += [pa.array(home), pa.array(packed[row].tolist(), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "cell", "home", "unit"])

    label_type = rows.schema["label"].dataType.simpleString()
    visited = live.mapInArrow(visits, f"vec_id long, label {label_type}, cell long, home boolean, unit binary")
    in_blocks = lambda n: F.greatest(F.ceil(n / BLOCK_ROWS), F.lit(1))
    sizes = visited.groupBy("label", "cell").agg(
        in_blocks(F.count_if("home")).alias("blocks"), in_blocks(F.count(F.lit(1))).alias("chunks"), F.max("home").alias("any")
    )
    # A cell is compared block by block: its own vectors are dealt over blocks,
    # those that visit it over chunks, each by their own number.
    dealt = visited.join(bounded_broadcast(sizes.where("any").drop("any")), ["label", "cell"])
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    keys = ["label", "cell", "block", "chunk"]
    queries = dealt.select("label", "cell", every("blocks").alias("block"), part("chunks").alias("chunk"), "vec_id", "unit")
    data = dealt.where("home").select("label", "cell", part("blocks").alias("block"), every("chunks").alias("chunk"), "vec_id", "unit")
    data = data.select(*(F.col(name).alias(f"own_{name}") for name in data.columns))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        read = lambda units: np.frombuffer(b"".join(units.to_pylist())).reshape(-1, width)
        rows, row_ids = read(right["own_unit"]), right["own_vec_id"].to_numpy()
        vectors, ids = read(left["unit"]), left["vec_id"].to_numpy()
        out = [[], [], []]
        for start in range(0, len(ids) if len(row_ids) else 0, BLOCK_ROWS):
            chunk = slice(start, start + BLOCK_ROWS)
            counts, a, b = block_links(vectors[chunk], rows, ids[chunk], row_ids, cosine)
            some = counts > 0
            for column, values in zip(out, ((ids[chunk][some], a), (counts[some], 0 * a), (ids[chunk][some], b))):
                column.extend(values)
        flat = [np.concatenate(column) if column else np.zeros(0, np.int64) for column in out]
        return pa.table([pa.array(column, pa.int64()) for column in flat], names=["vec_id", "n_links", "other"])

    found = queries.groupBy(*keys).cogroup(data.groupBy(*(f"own_{key}" for key in keys)))
    path = fresh_dir(spark, "links")
    found.applyInArrow(compare, "vec_id long, n_links long, other long").write.parquet(path)
    links = spark.read.parquet(path)
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    return (
        rows.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
