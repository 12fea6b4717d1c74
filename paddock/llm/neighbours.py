"""Approximate nearest neighbours with a navigable small-world graph for each shard.

Vectors are dealt over shards of bounded size. A shard's graph has layers: each
vector is in the lowest, and ever fewer are in those above. A search starts in
the top layer, moves to nearer vectors along links, and goes on one layer below
from where it ended. Graphs are stored as flat arrays of neighbour numbers, one
row for each shard, and searched by blocks of queries; the results of all shards
are merged. Equal vectors are one vertex that keeps its smallest ids.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.joins import never_broadcast
from paddock.llm.vectors import matrix, usable
from paddock.session import fresh_dir

SHARD_ROWS = 8192
QUERY_BLOCK = 512


def _squared(vectors: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its row of vertex numbers; infinite for -1."""
    gaps = vectors[ids] - points[:, None, :]
    return np.where(ids >= 0, np.einsum("qmd,qmd->qm", gaps, gaps), np.inf)


def search_layer(vectors, links, points, entries, width: int, step: int = 4):
    """The `width` nearest vertices found for each point, nearest first, and their squared distances."""
    n, rows = len(points), np.arange(len(points))[:, None]
    seen = np.zeros((n, len(links) + 1), dtype=bool)  # the last column is for -1
    seen[rows, entries] = True
    seen[:, -1] = True
    near = np.full((n, width), -1)
    near[:, : entries.shape[1]] = entries[:, :width]
    far = _squared(vectors, points, near)
    done = near < 0
    active = np.arange(n)
    while len(active):
        waiting = np.where(done[active], np.inf, far[active])
        pick = np.argsort(waiting, axis=1)[:, :step]
        fresh = np.isfinite(np.take_along_axis(waiting, pick, axis=1))
        active, pick, fresh = (x[fresh.any(axis=1)] for x in (active, pick, fresh))
        if not len(active):
            break
        at = active[:, None]
        done[at, pick] = True
        found = np.where(fresh[:, :, None], links[near[at, pick]], -1).reshape(len(active), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[at, found]] = -1
        seen[at, found] = True
        ids = np.concatenate([near[active], found], axis=1)
        gaps = np.concatenate([far[active], _squared(vectors, points[active], found)], axis=1)
        closed = np.concatenate([done[active], found < 0], axis=1)
        best = np.argsort(gaps, axis=1, kind="stable")[:, :width]
        near[active], far[active], done[active] = (np.take_along_axis(x, best, axis=1) for x in (ids, gaps, closed))
    return near, far


def choose_links(vectors, ids, gaps, most: int):
    """Up to `most` of each row's candidates: first those nearer to the vertex than to one already chosen, then the rest."""
    order = np.argsort(gaps, axis=1, kind="stable")
    ids, gaps = np.take_along_axis(ids, order, axis=1), np.take_along_axis(gaps, order, axis=1)
    points = vectors[ids]
    norms = (points**2).sum(axis=2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, dtype=bool)
    for j in range(ids.shape[1]):
        covered = (chosen & (between[:, j] < gaps[:, j, None])).any(axis=1)
        chosen[:, j] = ~covered & (ids[:, j] >= 0)
    rank = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(ids, rank, axis=1)


def build_layer(vectors, upper, n: int, most: int, width: int) -> np.ndarray:
    """Neighbour numbers of the first `n` vectors; `upper` has the layers above, top first."""
    links = np.full((n, most), -1)
    done = 0
    while done < n:
        new = np.arange(done, min(n, done + min(QUERY_BLOCK, max(done, 64))))
        points = vectors[new]
        gaps = ((points[:, None, :] - points[None]) ** 2).sum(axis=2)
        np.fill_diagonal(gaps, np.inf)
        nearest = np.argsort(gaps, axis=1)[:, :width]
        ids = np.where(np.isfinite(np.take_along_axis(gaps, nearest, axis=1)), new[nearest], -1)
        gaps = np.take_along_axis(gaps, nearest, axis=1)
        if done:
            old, far = search_layer(vectors, links[:done], points, descend(vectors, upper, points, done), width)
            ids, gaps = np.concatenate([ids, old], axis=1), np.concatenate([gaps, far], axis=1)
        chosen = choose_links(vectors, ids, gaps, most // 2)
        links[new, : chosen.shape[1]] = chosen
        # The chosen ones link back; where that makes too many, links are chosen anew.
        to, back = chosen.ravel(), np.repeat(new, chosen.shape[1])
        to, back = to[to >= 0], back[to >= 0]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        touched, first, counts = np.unique(to, return_index=True, return_counts=True)
        for start in range(0, len(touched), QUERY_BLOCK):
            part = slice(start, start + QUERY_BLOCK)
            extra = np.full((len(touched[part]), min(int(counts[part].max()), 4 * most)), -1)
            for row, (at, count) in enumerate(zip(first[part], counts[part])):
                some = back[at : at + count][: extra.shape[1]]
                extra[row, : len(some)] = some
            known = links[touched[part]]
            extra[(extra[:, :, None] == known[:, None, :]).any(axis=2)] = -1
            ids = np.concatenate([known, extra], axis=1)
            chosen = choose_links(vectors, ids, _squared(vectors, vectors[touched[part]], ids), most)
            links[touched[part]] = chosen
        done = int(new[-1]) + 1
    return links


def descend(vectors, layers, points, limit: int | None = None) -> np.ndarray:
    """For each point, the vertices from which to search the layer below `layers`."""
    entries = np.zeros((len(points), 1), dtype=np.int64)
    for links in layers:
        entries = search_layer(vectors, links, points, entries, 4)[0]
    if limit is not None:
        entries = np.where(entries < limit, entries, -1)
        entries[(entries < 0).all(axis=1), 0] = 0
    return entries


def build_graph(vectors: np.ndarray, most: int = 32, width: int = 64) -> list[np.ndarray]:
    """Layers of neighbour numbers, top first. Layer sizes fall by `most` / 2; vectors must come in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > most:
        sizes.append(math.ceil(sizes[-1] / (most // 2)))
    layers: list[np.ndarray] = []
    for n in reversed(sizes):
        layers.append(build_layer(vectors, layers, n, most, width))
    return layers


def search_graph(vectors, layers, points, k: int, width: int = 160):
    """The `k` nearest vertices found for each point and their squared distances."""
    near, far = search_layer(vectors, layers[-1], points, descend(vectors, layers[:-1], points), max(width, k))
    return near[:, :k], far[:, :k]


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` nearest rows of `df` found for each row of `queries`.

    `score` is the Euclidean distance in double precision; equal ones go to
    the smaller id. A row is no neighbour of a query with its own id. Null and
    zero vectors, those with null or non-finite numbers and rows without an id
    take no part. Repeated rows count once; shorter vectors are filled up with zeros.
    """
    spark = df.sparkSession
    read = lambda x: usable(x, vector_col).select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector")
    ).where("vec_id is not null")
    # One more than k, since one of them may be the query itself.
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = read(df).distinct().withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
    vertices = distinct.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    n, width = read(df).agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    shards = n // SHARD_ROWS + 1
    width = max(width or 1, read(queries).agg(F.max(F.size("vector"))).first()[0] or 1)
    kinds = "shard long, vectors binary, ids array<array<bigint>>, sizes array<bigint>, links binary"

    def build(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table["place"].to_numpy(), kind="stable")))
        vectors = matrix(table["vector"].to_pylist(), width)
        layers = build_graph(vectors)
        row = {
            "shard": [table["shard"][0].as_py()],
            "vectors": [vectors.tobytes()],
            "ids": [table["ids"].to_pylist()],
            "sizes": [[len(links) for links in layers]],
            "links": [b"".join(links.astype("<i4").tobytes() for links in layers)],
        }
        types = [pa.int64(), pa.binary(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.int64()), pa.binary()]
        return pa.table([pa.array(column, kind) for column, kind in zip(row.values(), types)], names=list(row))

    place = F.xxhash64("vector")
    dealt = vertices.select(F.pmod(place, F.lit(shards)).alias("shard"), F.xxhash64(place).alias("place"), "vector", "ids")
    path = fresh_dir(spark, "graphs")
    dealt.groupBy("shard").applyInArrow(build, kinds).write.parquet(path)
    graphs = spark.read.schema(kinds).parquet(path)

    asked = read(queries).distinct()
    blocks = asked.count() // QUERY_BLOCK + 1
    packed = (
        asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
        .select("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    )

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                vectors = np.frombuffer(one["vectors"]).reshape(-1, width)
                sizes = one["sizes"]
                flat = np.frombuffer(one["links"], "<i4").reshape(sum(sizes), -1).astype(np.int64)
                layers = np.split(flat, np.cumsum(sizes)[:-1])
                points = matrix([query["vector"] for query in one["queries"]], width)
                near, _ = search_graph(vectors, layers, points, k + 1)
                out = []
                for query, point, found in zip(one["queries"], points, near):
                    found = found[found >= 0]
                    gaps = np.sqrt(((vectors[found] - point) ** 2).sum(axis=1)).tolist()
                    pairs = sorted((gap, i) for gap, at in zip(gaps, found.tolist()) for i in one["ids"][at])
                    out += [(query["vec_id"], i, gap) for gap, i in [p for p in pairs if p[1] != query["vec_id"]][:k]]
                columns = zip(*out) if out else ([], [], [])
                types = [pa.int64(), pa.int64(), pa.float64()]
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, ["query_id", "vec_id", "score"])

    found = never_broadcast(packed).join(graphs, "shard").select("queries", "vectors", "ids", "sizes", "links")
    found = found.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )
