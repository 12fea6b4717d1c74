"""Score texts for toxicity with subword-bag embeddings and a linear softmax.

A word's vector is the mean of the embeddings of its character n-grams, a
text's vector the mean of its words', and a linear softmax over two classes
reads it. Embeddings and softmax are trained together in numpy on a bounded
sample of labelled texts. Misspelt words share most n-grams with the words they
stand for, so they score alike without having been seen.

Since all steps but the last are linear, a trained model gives each n-gram and
so each word one number; a text's log odds are the mean of its words' numbers.
"""

import math
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import map_columns, sliced, text_bytes
from paddock.llm.licenses import words_of

BUCKETS = 1 << 17
# Longer words are scored anew each time. Scripts without spaces make whole passages one word.
KEPT_BYTES = 64


def ngram_buckets(word: bytes, low: int = 3, high: int = 5) -> Iterator[int]:
    """Hash buckets of a word's n-grams, word ends marked, and of the whole word."""
    marked = b"<" + word + b">"
    size = len(marked)
    for n in range(low, high + 1):
        for i in range(size - n + 1):
            yield zlib.crc32(marked[i : i + n]) % BUCKETS
    yield zlib.crc32(marked) % BUCKETS


class ToxicityModel(dict):
    """Scores texts; keeps the numbers of up to `max_words` words it has met.

    `weights` has the number of every n-gram bucket, `bias` that of the softmax.
    """

    def __init__(self, weights: list[float], bias: float, max_words: int = 300_000):
        super().__init__()
        self.weights, self.bias, self.max_words = weights, bias, max_words

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.bias, self.max_words)

    def __missing__(self, word: bytes) -> float:
        numbers = array("d", map(self.weights.__getitem__, ngram_buckets(word)))
        number = sum(numbers) / len(numbers)
        if len(word) <= KEPT_BYTES:
            self[word] = number
        return number

    def score(self, text: bytes) -> float:
        """The probability of label 1."""
        if len(self) > self.max_words:
            for word in list(self)[self.max_words // 4 :]:
                del self[word]
        words = words_of(text)
        odds = self.bias + (sum(map(self.__getitem__, words)) / len(words) if words else 0.0)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def train(
    texts: Iterable[Counter],
    labels: list[int],
    share: float,
    dim: int = 8,
    steps: int = 300,
    min_texts: int = 10,
    scale: float = 100.0,
    decay: float = 1e-5,
    seed: int = 7,
) -> ToxicityModel:
    """Fit on word counts of texts with labels 0 and 1.

    Both classes weigh the same in training; the bias is then set for `share`,
    the share of label 1 among all labelled texts. Words in fewer than
    `min_texts` texts are left out of the fit but count in a text's length.
    """
    numbers: dict[bytes, int] = {}
    found = []
    for text in texts:  # numbers instead of words, so that the texts needn't be kept
        words = np.array([numbers.setdefault(word, len(numbers)) for word in text], dtype=np.int64)
        found.append((words, np.array([*text.values()]) / max(1, text.total())))
    labels = np.asarray(labels, dtype=np.float64)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel([0.0] * BUCKETS, math.log((share + 1e-3) / (1 - share + 1e-3)))
    rows = np.repeat(np.arange(len(found)), [len(words) for words, _ in found])
    cols, values = (np.concatenate(column) for column in zip(*found))
    common = np.bincount(cols, minlength=len(numbers)) >= min_texts
    kept, place = common[cols], np.cumsum(common) - 1
    rows, cols, values = rows[kept], place[cols[kept]], values[kept]
    grams = [np.fromiter(ngram_buckets(word), np.int64) for word, number in numbers.items() if common[number]]
    used, gram_ids = np.unique(np.concatenate([np.zeros(0, np.int64), *grams]), return_inverse=True)
    sizes = np.array([len(word) for word in grams], dtype=np.int64)
    word_ids, per_gram = np.repeat(np.arange(len(grams)), sizes), 1 / np.repeat(sizes, sizes)

    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (len(used), dim)), rng.normal(0, 0.1, dim), np.zeros(1)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    for step in range(1, steps + 1):
        embeddings, softmax, bias = params
        words = np.bincount(word_ids, per_gram * (embeddings @ softmax)[gram_ids], len(grams))
        odds = scale * np.bincount(rows, values * words[cols], len(found)) + bias
        error = weight * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels)
        to_words = scale * np.bincount(cols, values * error[rows], len(grams))
        to_grams = np.bincount(gram_ids, per_gram * to_words[word_ids], len(used))
        slopes = [
            np.outer(to_grams, softmax) + decay * embeddings,
            embeddings.T @ to_grams + decay * softmax,
            error.sum(keepdims=True),
        ]
        for p, slope, (mean, square) in zip(params, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p -= 0.05 * (1 - step / (steps + 1)) * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = scale * params[0] @ params[1]
    return ToxicityModel(weights.tolist(), float(params[2][0]) + math.log(share / (1 - share)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by its id's checksum."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_bytes: int = 32 << 20) -> ToxicityModel:
    """Train on labelled documents (doc_id, text; doc_id, toxic) that are not held out.

    Up to `max_rows` documents of label 1 and twice as many of label 0 are used,
    in order of their id's hash, of each as many as fit into `max_bytes` of text. A document with several
    labels takes the largest. Without both classes every score is the share of
    label 1.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = docs.where(~held_out(F.col("doc_id"))).select("doc_id", text_bytes("text").alias("text"))
    sizes = rows.select("doc_id", F.length("text").alias("size")).join(known, "doc_id").dropDuplicates(["doc_id"])
    share = sizes.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    chosen = []
    for label in (0, 1):
        left = max_bytes
        first = sizes.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows * (2 - label))
        for row in first.select("doc_id", "size").collect():
            if row.size <= left:
                chosen.append((row.doc_id, label))
                left -= row.size
    if not chosen:
        return train([], [], share)
    picked = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    sample = rows.join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id")
    marks = []

    def texts():
        for row in sample.toLocalIterator():
            marks.append(row.toxic)
            yield Counter(words_of(bytes(row.text)))

    return train(texts(), marks, share)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs` (doc_id, text).

    `predicted` is 1 from a score of 0.5. A text without words gets the score
    of the bias alone; a null text counts as empty. Only the text is read for a
    score. Repeated rows are scored once each, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def run(batches):
        model = shared.value
        for ids, held, texts in batches:
            scores = [model.score(text) for text in texts]
            yield [ids, held, scores, [int(score >= 0.5) for score in scores]]

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")), text_bytes("text"))
    return map_columns(rows, run, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` whose text scores below 0.5, with all their columns.

    Null and empty texts get the score of the bias alone. Repeated rows are kept or dropped together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))
    place = docs.columns.index("text")

    def run(batches):
        model = shared.value
        for batch in sliced(batches):
            texts = batch.column(place).to_pylist()
            yield batch.filter(pa.array([model.score((text or "").encode()) < 0.5 for text in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
