"""Neighbours found are measured against those of a full comparison."""

import numpy as np

from paddock.llm import neighbours
from paddock.llm.neighbours import nearest_neighbours
from tests.llm.vector_rows import is_usable, made_up_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 400)
    rows = made_up_vectors(3000)
    df = spark.createDataFrame(rows + rows[:3], SCHEMA).selectExpr("*", "1 shard")
    got = nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect()
    live = [row for row in rows if is_usable(row[1])]
    ids, vectors = np.array([row[0] for row in live]), np.array([row[1] for row in live], dtype=np.float64)
    hits = total = 0
    for query, vector, _ in [row for row in live if row[0] % 50 == 0]:
        gaps = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((ids, gaps)) if ids[i] != query][:10]
        found = sorted((row for row in got if row.query_id == query), key=lambda row: row.rank)
        assert [row.rank for row in found] == list(range(1, 11))
        assert [(row.score, row.vec_id) for row in found] == sorted((row.score, row.vec_id) for row in found)
        known = dict(zip(ids.tolist(), gaps.tolist()))
        assert all(abs(known[row.vec_id] - row.score) < 1e-12 for row in found)
        hits += len({row.vec_id for row in found} & set(ids[best].tolist()))
        total += 10
    assert hits >= 0.95 * total


def test_few_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.0, 1.0], 0), (4, None, 0)], SCHEMA)
    got = nearest_neighbours(df, df.where("vec_id = 2")).collect()
    assert [(row.rank, row.vec_id) for row in sorted(got, key=lambda row: row.rank)] == [(1, 1), (2, 3)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_queries_of_all_shards_are_not_gathered_in_the_driver(spark, capsys):
    df = spark.createDataFrame([(i, [1.0, float(i)], 0) for i in range(20)], SCHEMA)
    nearest_neighbours(df, df).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
