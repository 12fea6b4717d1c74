"""Archives give back every page, and captures come in one order."""

import base64
import hashlib
import random

from paddock.llm import warc
from paddock.llm.warc import LoserTree, merge_captures, read_captures, url_key, write_archives

# Pages made up for the test; some payloads hold the marks of WARC itself.
PAGES = [
    (5, "http://www.b.example/x?q=1", "<p>same</p>"),
    (3, "http://b.example/x?q=1", "<p>same</p>"),
    (9, "http://a.example/", "<p>same</p>"),
    (1, None, None),
    (2, "http://a.example/\r\nX: y", ""),
    (4, "http://[bad", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"),
    (6, "http://a.example/é", "é\n\r\n\r\n"),
    (7, "http://a.example/long", "x" * 3_000_000),
    (8, "http://a.example/end", "ends with\r\n"),
]


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "MERGE_ROWS", 4)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 digest", "2 size")
    write_archives(pages.repartition(3), f"{tmp_path}/all")
    captures = read_captures(spark, f"{tmp_path}/all")
    got = {row.page_id: row for row in captures.collect()}
    assert len(got) == captures.count() == len(PAGES)
    first = {}
    for page_id, _, html in sorted(PAGES, key=lambda page: page[0]):
        payload = (html or "").encode()
        refers = first.setdefault(payload, page_id)
        row = got[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if refers == page_id else ("revisit", refers))
    merged = [(row.url_key, row.captured_at, row.page_id) for row in merge_captures(captures, len(PAGES)).collect()]
    assert merged == sorted((row.url_key, row.captured_at, row.page_id) for row in got.values())


def test_small_payloads_are_stored_in_full(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/all", min_revisit_bytes=100)
    assert {row.record_type for row in read_captures(spark, f"{tmp_path}/all").collect()} == {"response"}


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    captures = read_captures(spark, f"{tmp_path}/none")
    assert merge_captures(captures, 0).count() == 0


def test_loser_tree():
    rng = random.Random(1)
    for n in range(9):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(20))) for _ in range(n)]
        assert list(LoserTree(runs, lambda x: x).until()) == sorted(x for run in runs for x in run)
        tree, got = LoserTree([], lambda x: x), []
        for run in sorted(filter(None, runs)):
            got += tree.until(run[0])
            tree.add(run)
        assert got + list(tree.until()) == sorted(x for run in runs for x in run)


def test_merge_of_many_runs(spark, monkeypatch):
    monkeypatch.setattr(warc, "MERGE_ROWS", 300)
    monkeypatch.setattr(warc, "BLOCK_ROWS", 7)
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "b)/é", "c" * i]), f"2024-01-0{rng.randint(1, 3)}", rng.choice([None, i]), "response", "", 0, None, f"{i % 9}", i)
        for i in range(2000)
    ]
    # Runs of nine archives, one of them out of order.
    runs = sorted(rows, key=lambda row: (row[7], warc._order(row) if row[7] != "4" else (str(row[8]),)))
    merged = merge_captures(spark.createDataFrame(runs, warc.CAPTURES), len(runs))
    assert [tuple(row) for row in merged.collect()] == sorted(rows, key=warc._order)
    assert merged.rdd.getNumPartitions() > 3


def test_url_key():
    assert url_key("HTTP://www.Example.COM/A?b=C") == "com,example)/a?b=c"
