"""Vectors made up for the tests: clusters of near copies, and odd rows."""

import numpy as np


def made_up_vectors(n=600, width=16, seed=4):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n // 6, width))
    rows = []
    for i in range(n):
        vector = base[i % len(base)] + rng.normal(size=width) * rng.choice([0.0, 0.02, 0.15])
        rows.append((i, vector.astype(np.float32).tolist(), i % len(base) % 3))
    odd = [None, [0.0] * width, [float("nan")] * width, [None] * width, [float("inf")] + [1.0] * (width - 1), []]
    rows += [(1000 + i, vector, 1) for i, vector in enumerate(odd)]
    return rows + [(1010, rows[0][1], None), (1011, rows[0][1], None)]


def is_usable(vector):
    return bool(vector) and None not in vector and bool(np.isfinite(vector).all()) and any(vector)
