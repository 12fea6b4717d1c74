"""Rank documents for text queries by reading impact-sorted postings without random access.

The documents of a task form shards. In a shard every query term has a list of
(document, gain) with the largest gains first. A query reads its lists in
parallel, block by block. A document's score lies between the gains read for it
and those plus, for each list it has not shown up in, the next gain there.
Reading ends when no other document can reach the best ones and the scores of
all that can are settled, ties included. The best of all shards are then merged,
so no document outside a shard's best is shuffled.
"""

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.batches import map_columns, text_bytes
from paddock.llm.licenses import words_of

SHARD_POSTINGS = 2_000_000
SHARD_DOCUMENTS = 20_000
NO_ID = np.iinfo(np.int64).max


def word_slices(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, in slices of about `size` bytes to bound memory."""
    start = 0
    while start < len(text):
        cut = text.find(b" ", start + size)
        end = cut if cut > 0 else len(text)
        yield words_of(text[start:end])
        start = end


class Queries(NamedTuple):
    """A block of queries: the number of each term, and each query's terms with their repeats."""

    terms: dict[bytes, int]
    items: list[tuple[int, dict[int, int]]]


def query_blocks(items: DataFrame, max_bytes: int = 4 << 20) -> Iterator[Queries]:
    """Queries (item_id, text) in blocks of about `max_bytes` of text."""
    rows = items.select(F.col("item_id").cast("long"), text_bytes("text").alias("text")).distinct()
    block, size = Queries({}, []), 0
    for item_id, same in groupby(rows.orderBy("item_id", "text").toLocalIterator(), lambda row: row.item_id):
        counts = Counter()
        for row in same:
            size += len(row.text)
            counts.update(words_of(bytes(row.text)))
        block.items.append((item_id, {block.terms.setdefault(w, len(block.terms)): n for w, n in counts.items()}))
        if size >= max_bytes:
            yield block
            block, size = Queries({}, []), 0
    if block.terms:
        yield block


def _known_terms(text: bytes, terms: dict[bytes, int]) -> tuple[Counter, int]:
    """How often a text has each numbered term, and the number of all its words."""
    found, n = Counter(), 0
    for words in word_slices(text):
        found.update(map(terms.get, words))
        n += len(words)
    found.pop(None, None)
    return found, n


class Statistics(NamedTuple):
    """Documents with words, their words in all, and each query term's weight."""

    documents: int
    words: int
    weights: np.ndarray


def collection_statistics(texts: DataFrame, queries) -> Statistics:
    """Count all `texts` (one column of bytes) for the broadcast `queries`; each task adds up its own first."""

    def count(batches):
        terms = queries.value.terms
        held, documents, words = Counter(), 0, 0
        for (column,) in batches:
            for text in column:
                found, n = _known_terms(text, terms)
                held.update(found.keys())
                documents += n > 0
                words += n
        yield [[-2, -1, *held.keys()], [documents, words, *held.values()]]

    rows = map_columns(texts, count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    counts = {-2: 0, -1: 0} | dict(map(tuple, rows))
    documents = counts[-2]
    ratios = ((2 * documents + 2) / (2 * counts.get(term, 0) + 1) for term in range(len(queries.value.terms)))
    return Statistics(documents, counts[-1], np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64))


class Shard:
    """Impact-sorted postings of some documents."""

    def __init__(self, ids: list, sizes: array, rows: array, terms: array, repeats: array, stats: Statistics):
        self.ids = np.array([NO_ID if i is None else i for i in ids], np.int64)
        rows, terms, repeats = (np.frombuffer(column, np.int64) for column in (rows, terms, repeats))
        length = 75 + 25 * np.frombuffer(sizes, np.int64)[rows] * stats.documents // max(1, stats.words)
        gains = stats.weights[terms] * (1_000_000_000 * repeats // (1000 * repeats + 12 * length))
        order = np.lexsort((-gains, terms))
        self.rows, self.gains = rows[order], gains[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(stats.weights) + 1))

    def best(self, query: dict[int, int], k: int, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k highest-scoring documents above 0, equal scores by id."""
        lists = []
        for term, repeats in query.items():
            first, end = self.starts[term : term + 2]
            if first < end and self.gains[first]:
                lists.append((self.rows[first:end], self.gains[first:end] * repeats))
        low = np.zeros(len(self.ids), np.int64)
        seen = np.zeros((len(lists), len(self.ids)), bool)
        following = np.array([gains[0] for _, gains in lists], np.int64)
        open_rows, at = np.zeros(0, np.int64), 0
        while following.any():
            for i, (rows, gains) in enumerate(lists):
                if following[i]:
                    read = slice(at, at + block)
                    low[rows[read]] += gains[read]
                    seen[i, rows[read]] = True
                    following[i] = gains[at + block] if at + block < len(gains) else 0
            at, block = at + block, 2 * block
            kth = np.partition(low, -k)[-k] if len(low) >= k else 0
            unread = following.sum()
            if unread >= kth:  # a document not met so far could still be among the best
                continue
            open_rows = np.flatnonzero(low + unread >= kth)
            high = low[open_rows] + following @ ~seen[:, open_rows]
            reachable = high >= kth
            if (high == low[open_rows])[reachable].all():
                open_rows = open_rows[reachable]
                break
        else:
            open_rows = np.flatnonzero(low)
        order = np.lexsort((self.ids[open_rows], -low[open_rows]))[:k]
        return self.ids[open_rows][order], low[open_rows][order]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best rows of `docs` (doc_id, text) for each of `items` (item_id, text).

    Equal scores are ordered by doc_id, rows without an id last. Repeated rows
    of `docs` are documents of their own. Texts that share an item_id are one
    query; a repeated row of `items` counts once. Null texts hold no term.
    `docs` is read twice for each block of queries. Other columns are ignored.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in query_blocks(items):
        found = found.union(_search_block(docs, spark.sparkContext.broadcast(block), k))
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries, k: int) -> DataFrame:
    stats = docs.sparkSession.sparkContext.broadcast(
        collection_statistics(docs.select(text_bytes("text")), queries)
    )

    def best(ids, *columns):
        result = [], [], []
        shard = Shard(ids, *columns, stats.value)
        for item_id, query in queries.value.items:
            doc_ids, scores = shard.best(query, k)
            result[0].extend([item_id] * len(doc_ids))
            result[1].extend(None if i == NO_ID else i for i in doc_ids.tolist())
            result[2].extend(scores.tolist())
        return list(result)

    def search(batches):
        new = lambda: ([], array("q"), array("q"), array("q"), array("q"))
        ids, sizes, rows, terms, repeats = shard = new()
        for doc_ids, texts in batches:
            for doc_id, text in zip(doc_ids, texts):
                found, n = _known_terms(text, queries.value.terms)
                if not found:
                    continue
                rows.extend([len(ids)] * len(found))
                terms.extend(found.keys())
                repeats.extend(found.values())
                ids.append(doc_id)
                sizes.append(n)
                if len(rows) >= SHARD_POSTINGS or len(ids) >= SHARD_DOCUMENTS:
                    yield best(*shard)
                    ids, sizes, rows, terms, repeats = shard = new()
        if ids:
            yield best(*shard)

    rows = docs.select(F.col("doc_id").cast("long"), text_bytes("text"))
    return map_columns(rows, search, "item_id long, doc_id long, score long")
