"""The draw compared with sorting every row, on made-up texts with ties and repeated rows."""

import hashlib
import math
import random
import re
import zlib

import pytest

from paddock.llm import resampling


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, target, percent, least, seed):
    """Every row as (doc_id, n_features, weight, score, rank)."""
    bucket = lambda word: zlib.crc32(word.encode()) % 10000
    source, wanted = [0] * 10000, [0] * 10000
    for counts, texts in ((source, [text for _, text in docs]), (wanted, target)):
        for text in texts:
            for word in words(text):
                counts[bucket(word)] += 1
    s, t = sum(source), sum(wanted)
    gain = [
        math.floor(1000 * math.log((b + 1) * (s + 10000) / ((a + 1) * (t + 10000)))) for a, b in zip(source, wanted)
    ]
    rows = []
    for doc_id, text in docs:
        found = words(text)
        weight = math.floor(sum(gain[bucket(word)] for word in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None])
    able = sorted((row for row in rows if row[1] >= least), key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return rows


@pytest.mark.parametrize("percent", [10, 100, 0])
def test_every_row_sorted(spark, percent):
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{int(rng.expovariate(0.02))}" for _ in range(n))
    docs = [(i, text(rng.choice([5, 19, 20, 60]))) for i in range(1500)]
    docs += [(3, text(30)) for _ in range(3)] + [docs[8]] * 200 + [(None, text(40)), (None, text(40))]
    docs += [(7000, None), (7001, ""), (7002, "É" * 30 + " A-b_c " * 9), (7003, "w1 " * 500_000)]
    target = [text(50), "W1 w1 w2", None]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 score", "'a' row")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(frame.repartition(5), wanted, percent).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, brute_force(docs, target, percent, 20, 2024)), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0), percent=100).first().rank == 1
