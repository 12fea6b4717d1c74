"""Shards hold every token once, in the permuted order, and can be read from any place."""

from array import array

import numpy as np

from paddock.llm import training_order
from paddock.llm.token_ids import WordEncoder, encoder, tokenizer_file
from paddock.llm.training_order import (
    END_ID,
    KEPT_WORDS,
    Permutation,
    describe_order,
    read_training_order,
    write_training_order,
)


def test_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training_order, "SHARD_ROWS", 7)
    path = tokenizer_file("word_bpe_49k.json")
    texts = [None, "", "same words", "same words", "long " * 3000] + [f"text number {i} \n é" for i in range(300)]
    source = f"{tmp_path}/docs"
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, place int").repartition(3)
    docs.write.parquet(source)
    n = write_training_order(spark.read.parquet(source), f"{tmp_path}/shards", path, length=64)
    rows = read_training_order(spark, f"{tmp_path}/shards", length=64).collect()
    assert sorted(row.place for row in rows) == list(range(n))
    assert all(row.shard == row.place // 7 and len(row.ids) == 128 for row in rows)
    encoder = WordEncoder(path, 2)
    count = lambda ids: np.bincount(array("H", ids), minlength=END_ID + 1)
    wanted = sum(count(encoder.encode(text or "")) for text in texts)
    found = sum(count(bytes(row.ids)) for row in rows)
    assert (wanted[:END_ID] == found[:END_ID]).all() and found[END_ID] >= len(texts)
    later = read_training_order(spark, f"{tmp_path}/shards", length=64, first=10).collect()
    assert {row.place: row.ids for row in later} == {row.place: row.ids for row in rows if row.place >= 10}
    described = describe_order(read_training_order(spark, f"{tmp_path}/shards", length=64), n).collect()
    assert sorted(row.sequence for row in described) == list(range(n))
    assert sum(row.n_documents for row in described) == len(texts)


def test_sequences_join_to_the_texts(spark, tmp_path):
    path, length = tokenizer_file("word_bpe_49k.json"), 16
    texts = ["", None, *(" ".join(f"word{i}" for i in range(n % 40)) for n in range(200)), "b " * 16, "a " * 15]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    n = write_training_order(docs, f"{tmp_path}/shards", path, length=length)
    rows = read_training_order(spark, f"{tmp_path}/shards", length=length).collect()
    order, encoder = Permutation(n, 1), WordEncoder(path, 2)
    rows.sort(key=lambda row: order.number([row.place])[0])
    end = END_ID.to_bytes(2, "little")
    stream = b"".join(encoder.encode(text or "") + end for text in texts)
    assert b"".join(bytes(row.ids[: 2 * row.n_ids]) for row in rows) == stream
    at, ends = 0, []
    for text in texts:
        at += len(encoder.encode(text or "")) // 2 + 1
        ends.append((at - 1) // length)
    assert [row.n_documents for row in rows] == [ends.count(i) for i in range(n)]


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "text string")
    assert write_training_order(docs, f"{tmp_path}/none", tokenizer_file("word_bpe_49k.json")) == 0


def test_permutation():
    for n in (1, 2, 3, 10, 1000, 4097):
        order = Permutation(n, 5)
        places = order.place(np.arange(n))
        assert sorted(places) == list(range(n)) and (order.number(places) == np.arange(n)).all()
    assert (Permutation(1000, 5).place(np.arange(1000)) != Permutation(1000, 6).place(np.arange(1000))).any()


def test_rare_words_are_encoded_once():
    kept = encoder(tokenizer_file("word_bpe_49k.json"), 2, KEPT_WORDS)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [a + b + c + d for a in letters for b in letters for c in letters for d in letters][:300_000]
    for start in range(0, len(words), 1000):
        kept.encode(" ".join(words[start : start + 1000]))
    kept.encode("")
    assert all(word in kept for word in words)
