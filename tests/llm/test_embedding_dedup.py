"""Links, groups and kept vectors match a comparison of all pairs."""

import numpy as np

from paddock.llm import embedding_dedup
from paddock.llm.embedding_dedup import near_duplicate_vectors, nearest_cells
from tests.llm.vector_rows import is_usable, made_up_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_groups(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 10)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    rows = made_up_vectors()
    df = spark.createDataFrame(rows + rows[:3], SCHEMA).selectExpr("*", "1 cell", "2 unit")
    live = [row for row in rows if is_usable(row[1]) and row[2] is not None]
    units = np.array([row[1] for row in live], dtype=np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([row[2] for row in live])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.array([row[0] for row in live])
    for _ in range(len(live)):
        low = np.minimum(group, np.where(linked, group, 10**9).min(axis=1))
        if (low == group).all():
            break
        group = low
    expected = {row[0]: (0, row[0]) for row in rows}
    expected |= {row[0]: (int(n), int(g)) for row, n, g in zip(live, linked.sum(axis=1), group)}
    got = near_duplicate_vectors(df).collect()
    assert len(got) == len(rows) and linked.any()
    assert {row.vec_id: (row.n_links, row.component_id) for row in got} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in got)


def test_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([(1, None, 2)], SCHEMA)).collect()[0].kept


def test_cells_come_nearest_first():
    rng = np.random.default_rng(1)
    for rows, columns in ((1, 1), (1, 9), (7, 5), (20, 20)):
        low, high = rng.integers(0, 9, rows) / 8, rng.random(columns)
        bounds = low[:, None] + high
        cells = list(nearest_cells(low, high, 1.2))
        assert sorted(cells) == sorted(zip(*map(np.ndarray.tolist, np.nonzero(bounds <= 1.2))))
        assert all(bounds[a] <= bounds[b] for a, b in zip(cells, cells[1:]))
