"""Draw documents whose words are spread like those of a target text collection.

Words are hashed into buckets. A bucket's gain says how much more frequent it
is in the target than in the documents, a document's weight is the mean gain of
its words. Random noise keyed by the document's id is added to the weights, so
that the highest sums are a sample without replacement in proportion to them.

The draw needs no sort of all documents: pivot keys chosen at random split the
remaining range, exact counts between them tell which part holds the last
drawn key, and a few rounds later only that key is left. Only the drawn
documents are sorted and ranked.
"""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paddock.llm.batches import map_columns, text_bytes
from paddock.llm.search import NO_ID, word_slices
from paddock.session import fresh_dir

BUCKETS = 10_000
PIVOTS = 16


class WordBuckets(dict):
    """Buckets of words; keeps those of up to `max_words` it has met."""

    def __init__(self, max_words: int = 300_000):
        super().__init__()
        self.max_words = max_words

    def __missing__(self, word: bytes) -> int:
        bucket = zlib.crc32(word) % BUCKETS
        if len(self) < self.max_words and len(word) <= 64:
            self[word] = bucket
        return bucket


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket; each task adds up its own first."""

    def count(batches):
        buckets, found = WordBuckets(), Counter()
        for (column,) in batches:
            for text in column:
                for words in word_slices(text):
                    found.update(map(buckets.__getitem__, words))
        yield [list(found.keys()), list(found.values())]

    counts = np.zeros(BUCKETS, np.int64)
    rows = map_columns(texts.select(text_bytes(text_col)), count, "bucket int, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """floor(1000 * log) of each bucket's smoothed share in the target over that in the source."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * s_all / ((s + 1) * t_all) for s, t in zip(source.tolist(), target.tolist()))
    return [math.floor(1000 * math.log(ratio)) for ratio in ratios]


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, target: DataFrame, seed: int) -> DataFrame:
    """(doc_id, n_features, weight, score) for every row of `docs` (doc_id, text)."""
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def run(batches):
        buckets, gain = WordBuckets(), gains.value
        for ids, texts in batches:
            sizes, weights = [], []
            for text in texts:
                n = total = 0
                for words in word_slices(text):
                    n += len(words)
                    total += sum(map(gain.__getitem__, map(buckets.__getitem__, words)))
                sizes.append(n)
                weights.append(total // n if n else 0)
            yield [ids, sizes, weights, [w + noise(i, seed) for i, w in zip(ids, weights)]]

    rows = docs.select(F.col("doc_id").cast("long"), text_bytes("text"))
    return map_columns(rows, run, "doc_id long, n_features long, weight long, score long")


def _key(row=None) -> Column:
    """The order of the draw: highest score, smallest id (none last), row number. Of the columns, or of a collected row."""
    score, doc_id, number = (F.col(c) if row is None else F.lit(row[c]).cast("long") for c in ("score", "doc_id", "row"))
    return F.struct((-score).alias("low"), F.coalesce(doc_id, F.lit(int(NO_ID))).alias("id"), number.alias("row"))


def kth_in_order(rows: DataFrame, k: int, seed: int = 1) -> Row:
    """The k-th of `rows` (score, doc_id, row) in the order of the draw; `row` is unique.

    Each round reads what is left of the range twice: for the pivots, the rows
    with the smallest hashes, and to count exactly what lies below each, equals
    it and lies above.
    """
    while True:
        pivots = rows.orderBy(F.xxhash64("row", F.lit(seed)), "row").limit(PIVOTS).orderBy(_key()).collect()
        part = F
        for i, pivot in enumerate(pivots):
            part = part.when(_key() < _key(pivot), 2 * i).when(_key() == _key(pivot), 2 * i + 1)
        for place, n in sorted(map(tuple, rows.groupBy(part.otherwise(2 * len(pivots))).count().collect())):
            if k <= n:
                break
            k -= n
        if place % 2:
            return pivots[place // 2]
        if place:
            rows = rows.where(_key() > _key(pivots[place // 2 - 1]))
        if place < 2 * len(pivots):
            rows = rows.where(_key() < _key(pivots[place // 2]))
        seed += 1


def rank_rows(rows: DataFrame) -> DataFrame:
    """`rows` with their `rank` from 1 in the order of the draw, sorted in ranges over many tasks."""
    path = fresh_dir(rows.sparkSession, "drawn")
    ordered = rows.repartitionByRange(_key()).sortWithinPartitions(_key())
    number = F.monotonically_increasing_id()  # the task in the upper bits, the place in it in the lower 33
    ordered.select("*", number.alias("place")).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("task", F.shiftright("place", 33))
    first, starts = 1, []
    for task, n in sorted(map(tuple, stored.groupBy("task").count().collect())):
        starts.append((task, first))
        first += n
    starts = rows.sparkSession.createDataFrame(starts, "task long, first long")
    rank = F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)
    return stored.join(F.broadcast(starts), "task").select(*rows.columns, rank.alias("rank"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of `docs` (doc_id, text).

    `percent` of the rows with at least `min_words` words are drawn, rounded
    down; the others have no rank. `target` (text) sets the wanted spread of
    words. Null texts have no words. Repeated rows are drawn independently of
    each other, as rows of their own; a row without an id comes last among
    equal scores. Other columns of both tables are ignored.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "scores")
    score_documents(docs, target, seed).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    able = F.col("n_features") >= min_words
    k = percent * scored.where(able).count() // 100
    shown = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*shown, F.lit(None).cast("long").alias("rank"))
    last = _key(kth_in_order(scored.where(able).select("score", "doc_id", "row"), k))
    drawn = rank_rows(scored.where(able & (_key() <= last)))
    others = scored.where(~able | (_key() > last))
    return drawn.select(*shown, "rank").union(others.select(*shown, F.lit(None).cast("long")))
