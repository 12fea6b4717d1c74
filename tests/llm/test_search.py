"""Ranked search compared with scoring every document, on made-up texts with many ties."""

import math
import random
from collections import Counter, defaultdict

import pytest

from paddock.llm import search
from paddock.llm.licenses import words_of


def brute_force(docs, items, k):
    """Score every document for every item."""
    counts = [(i, Counter(words_of((text or "").encode()))) for i, text in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(word for _, c in counts for word in c)
    queries = defaultdict(Counter)
    for item_id, text in set(items):
        queries[item_id].update(words_of((text or "").encode()))
    for item_id, query in queries.items():
        scored = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n // max(1, total)
            score = 0
            for word, repeats in query.items():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[word] + 1)))
                score += repeats * weight * (1000000000 * c[word] // (1000 * c[word] + 12 * m))
            if score:
                scored.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("shard", [7, 20_000])
def test_every_document_scored(spark, monkeypatch, shard):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(words[min(59, int(rng.expovariate(0.1)))] for _ in range(n))
    docs = [(i, text(rng.choice([3, 10, 200]))) for i in range(1500)]
    docs += [(i + 5000, "W3 w7,w50") for i in range(40)]
    docs += docs[:30] + [(None, "w3 w7 w50 w50"), (7000, None), (7001, ""), (7002, "w1 " * 400_000)]
    items = [(i, text(rng.randint(1, 12))) for i in range(40)] + [(40, None), (41, "absent"), (42, "w3 w7 W50")]
    items += [items[0], (1, "w59 w58"), (None, "w5")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 item_id", "2 score")
    got = search.rank_documents(frame.repartition(5), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_force(docs, items, 20), key=str)


def test_reading_stops_early():
    # One document holds both rare terms; the long list of the common one must not be read to its end.
    ids, n = list(range(5000)), 5000
    rows, terms, repeats = [*ids, 9], [0] * n + [1], [*([1] * 9), 50, *([1] * (n - 10)), 5]
    arrays = [search.array("q", column) for column in ([100] * n, rows, terms, repeats)]
    shard = search.Shard(ids, *arrays, search.Statistics(n, 100 * n, search.np.array([10, 9000])))
    shard.gains[2000:5000] = -(10**15)  # reading these would spoil the result
    doc_ids, scores = shard.best({0: 1, 1: 1}, 1)
    assert doc_ids.tolist() == [9] and scores[0] > 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
