"""Held-out accuracy on texts made up for the test, misspellings included."""

import random
import zlib
from collections import Counter

from paddock.llm.licenses import words_of
from paddock.llm.toxicity import drop_toxic, score_toxicity, train


def made_up(n):
    """Random words; every third text also holds made-up insults, some misspelt."""
    rng = random.Random(11)
    for doc_id in range(n):
        words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(20, 90))]
        toxic = int(doc_id % 3 == 0)
        for _ in range(3 * toxic):
            insult = rng.choice(["dumbkopf", "dumbkopff", "vixgrump", "vixgrumpy"])
            words.insert(rng.randrange(len(words)), insult)
        yield doc_id, " ".join(words), toxic


def test_held_out(spark):
    rows = list(made_up(900))
    odd = [(5000, None), (5001, ""), (5001, ""), (None, "a"), (5002, "x" * 100000)]
    docs = spark.createDataFrame([row[:2] for row in rows] + odd, "doc_id long, text string").selectExpr("*", "1 score")
    labels = spark.createDataFrame(
        [(i, toxic) for i, _, toxic in rows if i % 2] + [(1, None), (3, 1), (99999, 1)], "doc_id long, toxic int"
    )
    got = score_toxicity(docs, labels).collect()
    assert len(got) == len(rows) + len(odd)
    truth = {i: toxic for i, _, toxic in rows}
    held = [row for row in got if row.doc_id in truth and row.held_out]
    assert {row.doc_id for row in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(row.predicted == truth[row.doc_id] for row in held) >= 0.95 * len(held)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in got)
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 1


def test_scripts_without_spaces():
    # Made-up passages: random kana, with an invented insult far behind the start of every second one.
    rng = random.Random(3)
    kana = lambda n: "".join(chr(rng.randint(0x3042, 0x3062)) for _ in range(n))
    start = kana(40)
    texts = [(start + kana(20) + "ヴィクグルンプ" * (i % 2) + kana(5)).encode() for i in range(80)]
    assert all(len(words_of(text)) == 1 for text in texts)
    model = train([Counter(words_of(text)) for text in texts[:40]], [i % 2 for i in range(40)], 0.5, min_texts=1)
    assert [model.score(text) >= 0.5 for text in texts[40:]] == [i % 2 == 1 for i in range(40)]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {row.predicted for row in score_toxicity(docs, labels).collect()} == {0}
    assert score_toxicity(docs.limit(0), labels).count() == 0
