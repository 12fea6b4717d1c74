"""Fingerprints and groups match a brute-force comparison of all pairs."""

import random
import re

import xxhash

from paddock.llm.simhash import drop_near_duplicates, linked_fingerprints, near_duplicates


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts():
    """Random words with copies that differ in a few of them, and odd texts."""
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([4, 150, 400]))]
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"x{rng.randrange(500)}"
    return texts + [None, "", " \n", "one", "ONE", "two words", "Ä É\x0bx", "same", "same", "a b c", "word " * 30000]


def test_groups(spark):
    texts = made_up_texts()
    rows = [(i * 3 + 1, text, "clash", 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component_id int")
    prints = [plain_fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    got = {row.doc_id: row for row in near_duplicates(docs).collect()}
    assert len(got) == len(rows) == docs.count()
    for i, (doc_id, *_) in enumerate(rows):
        assert got[doc_id].fingerprint == f"{prints[i]:016x}"
        assert got[doc_id].component_id == rows[group[i]][0]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {rows[i][0] for i in set(group)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_cells_are_not_gathered_in_the_driver(spark, capsys):
    linked_fingerprints(spark.range(40).toDF("fp")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
