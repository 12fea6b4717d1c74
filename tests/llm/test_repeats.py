"""Removed bytes match a plain search for every run of bytes in smaller documents."""

import hashlib
import random

import numpy as np

from paddock.llm import repeats
from paddock.llm.repeats import remove_repeats
from paddock.llm.suffixes import PrefixHash, sort_positions


def plain(rows, size):
    first = {}
    for doc_id, text in rows:
        whole = (text or "").encode()
        for i in range(len(whole) - size + 1):
            if doc_id is not None:
                run = whole[i : i + size]
                first[run] = min(first.get(run, doc_id), doc_id)
    for doc_id, text in rows:
        whole = (text or "").encode()
        gone = bytearray(len(whole))
        for i in range(len(whole) - size + 1):
            if doc_id is not None and first[whole[i : i + size]] < doc_id:
                gone[i : i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(whole, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield doc_id, len(whole), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def made_up(seed):
    """Random letters with shared passages of many lengths, copies, near copies and odd texts."""
    rng = random.Random(seed)
    letters = lambda n, kinds="abcdefé ": "".join(rng.choice(kinds) for _ in range(n))
    shared = [letters(n) for n in (49, 50, 51, 70, 71, 90, 400)]
    texts = ["".join(letters(rng.randrange(60)) + rng.choice(shared) for _ in range(rng.randint(1, 5))) for _ in range(40)]
    near = list(texts[3] * 3)
    for _ in range(20):
        near[rng.randrange(len(near))] = "x"
        texts.append("".join(near))
    texts += [None, "", "short", texts[3], texts[3], "a" * 300, "b" + "a" * 120, "ab" * 200, "ba" * 60, letters(200, "ab") * 3]
    rng.shuffle(texts)
    rows = [(i * 7 % 101, text) for i, text in enumerate(texts)]
    return rows + [(5, texts[0]), (5, texts[1]), (None, texts[2]), (None, None)]


def test_against_plain_search(spark):
    rows = made_up(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' b", "1 bucket")
    got = remove_repeats(docs).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain(rows, 50)))
    assert remove_repeats(docs.limit(0)).count() == 0


def test_long_texts_in_slices(spark):
    rng = random.Random(2)
    long = "".join(rng.choice("abcdefgh") for _ in range(repeats.SLICE + 5000))
    rows = [(1, long), (2, "x" * 60 + long[-6000:]), (3, long[repeats.SLICE - 100 : repeats.SLICE + 100])]
    got = {row.doc_id: row for row in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].n_removed for i in (1, 2, 3)] == [0, 6000, 200]


def test_rows_with_shortened_texts(spark):
    rows = [(1, "é" * 40 + "tail", "a"), (2, "xé" + "é" * 39, "b"), (3, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, c0 string")
    got = remove_repeats(docs, with_rows=True)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, "é" * 40 + "tail", "a"), (2, "x", "b"), (3, None, "c")]


def test_suffix_order():
    rng = np.random.default_rng(0)
    text = rng.integers(97, 99, 2000).astype(np.uint8)
    starts, groups = rng.integers(0, 1950, 3000), rng.integers(0, 5, 3000)
    order, same = sort_positions(text, starts, groups, 50)
    runs = [(groups[i], text[starts[i] : starts[i] + 50].tobytes()) for i in order]
    assert runs == sorted(runs)
    assert same.tolist() == [i > 0 and run == runs[i - 1] for i, run in enumerate(runs)]


def test_regular_texts_with_equal_polynomial_hashes():
    """Made-up texts whose polynomial hashes agree for any base modulo a power of two, though they differ."""
    rng = np.random.default_rng(3)
    signs = np.array([bin(i).count("1") % 2 for i in range(2048)])

    def text(block, sign):
        return b"".join(block + (b"x", b"y")[s ^ sign] for s in signs)

    while True:  # a block whose smallest hash lies in every run makes the whole text one stretch
        block = bytes(rng.integers(97, 120, 24).tolist())
        a, b = (repeats.stretches([(i, 0, 0, text(block, i))], 50) for i in (0, 1))
        if len(a["keys"]) == len(b["keys"]) == 1 and a["keys"] == b["keys"]:
            break
    prefix = [PrefixHash(np.frombuffer(text(block, i), np.uint8)) for i in (0, 1)]
    ends = np.array([0]), np.array([2048 * 25])
    assert prefix[0].spans(*ends) == prefix[1].spans(*ends)
    both = {name: np.concatenate([a[name], b[name]]) for name in a}
    _, repeated, undecided = repeats.settle(both)
    assert not repeated.any() and undecided.all()
