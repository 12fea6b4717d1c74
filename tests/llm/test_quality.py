"""Held-out accuracy on texts made up for the test, bad in one part only, and odd rows."""

import random
import zlib

import numpy as np
import pytest

from paddock.llm.quality import FEATURES, _forward, _slopes, encode_passages, score_quality, train


def made_up(n):
    """Random prose; every third text has a made-up stretch of shouting or repetition somewhere."""
    rng = random.Random(4)
    for doc_id in range(n):
        words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(80, 600))]
        good = int(doc_id % 3 != 0)
        if not good:
            place, word = rng.randrange(len(words)), rng.choice(words)
            words[place:place] = rng.choice([[word.upper() + "!!"], [word]]) * 70
        yield doc_id, " ".join(words), good


def test_held_out(spark):
    rows = list(made_up(1200))
    odd = [(5000, None), (5001, ""), (5001, ""), (None, "a"), (5002, "x" * 1_500_000), (5003, "\0\n é")]
    docs = spark.createDataFrame([row[:2] for row in rows] + odd, "doc_id long, text string").selectExpr("*", "1 quality")
    marks = [(i, good) for i, _, good in rows] + [(1, None), (3, 0), (None, 1), (99999, 1)]
    got = score_quality(docs, spark.createDataFrame(marks, "doc_id long, quality int")).collect()
    assert len(got) == len(rows) + len(odd)
    truth = {i: good for i, _, good in rows}
    held = [row for row in got if row.doc_id in truth and row.held_out]
    assert {row.doc_id for row in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(row.predicted == truth[row.doc_id] for row in held) >= 0.95 * len(held)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in got)


def test_slopes_match_differences():
    rng = np.random.default_rng(1)
    shapes = [(FEATURES, 3), (3,), (3, 2), (3, 2), (2,), (3,), (1,)]
    params = [rng.normal(0, 0.5, shape) for shape in shapes]
    passages, starts, owner = rng.normal(0, 1, (5, FEATURES)), np.array([0, 2]), np.array([0, 0, 1, 1, 1])
    labels = np.array([0.0, 1.0])

    def loss():
        score = _forward(params, passages, starts, owner)[0]
        return -np.log(np.where(labels == 1, score, 1 - score)).mean()

    for param, slope in zip(params, _slopes(params, passages, starts, owner, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept = param[at]
        param[at] = kept + 1e-5
        above = loss()
        param[at] = kept - 1e-5
        assert (above - loss()) / 2e-5 == pytest.approx(slope[at], rel=1e-3)
        param[at] = kept


def test_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {row.score for row in score_quality(docs, labels).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
    assert train([encode_passages(b"a")], [1]).score(b"b") > 0.99
