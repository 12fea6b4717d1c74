"""Score texts for quality by attention over their passages.

A text is cut into passages, and each is described by how its kinds of
characters follow each other and how often its words repeat. A small network
encodes every passage; gated attention, learnt from the labels of whole texts,
weighs the encodings, and a logistic unit reads their weighted sum. So a text
that is bad in one part only is judged by that part, although no label says
where it is.
"""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import map_columns, text_bytes
from paddock.session import fresh_dir

PASSAGE_BYTES = 400
# Kinds of bytes; 0 is a control character.
KINDS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n\t\r\v\f",
    ".,;:'\"-()",
    "!?",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
]
_KIND = np.zeros(256, np.int64)
for _number, _letters in enumerate(KINDS, 1):
    _KIND[list(_letters.encode())] = _number
_KIND[128:] = len(KINDS) + 1
_N = len(KINDS) + 2
FEATURES = _N * _N + 3


def encode_passages(text: bytes) -> np.ndarray:
    """One row of features for every passage; an empty text is one empty passage."""
    size = 2500 * PASSAGE_BYTES  # so many bytes at a time, to bound memory
    parts = [_encode(text[start : start + size]) for start in range(0, max(1, len(text)), size)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _encode(text: bytes) -> np.ndarray:
    n = max(1, -(-len(text) // PASSAGE_BYTES))
    rows = np.zeros((n, FEATURES), np.float32)
    if not text:
        return rows
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    passage = np.arange(len(kinds)) // PASSAGE_BYTES
    after = np.append(kinds[1:], 0)
    pairs = np.bincount(passage * _N * _N + kinds * _N + after, minlength=n * _N * _N).reshape(n, -1)
    sizes = np.bincount(passage, minlength=n)
    rows[:, : _N * _N] = np.sqrt(pairs / sizes[:, None])
    words = text.split()
    if words:
        gap = (kinds == 4) | (kinds == 5)
        starts = np.flatnonzero(~gap & np.append(True, gap[:-1]))
        place, ids = starts // PASSAGE_BYTES, np.fromiter(map(hash, words), np.int64, len(words))
        count = np.maximum(1, np.bincount(place, minlength=n))
        order = np.lexsort((ids, place))
        again = (np.diff(place[order]) == 0) & (np.diff(ids[order]) == 0)
        rows[:, -3] = np.bincount(place[1:], ids[1:] == ids[:-1], n) / count
        rows[:, -2] = np.bincount(place[order][1:], again, n) / count
        rows[:, -1] = count / sizes
    return rows


class QualityModel:
    """The trained network: `params` in the order that `_forward` reads them."""

    def __init__(self, params: list[np.ndarray], mean: np.ndarray, scale: np.ndarray):
        self.params, self.mean, self.scale = params, mean, scale

    def score(self, text: bytes) -> float:
        """The probability of label 1."""
        passages = (encode_passages(text) - self.mean) / self.scale
        return float(_forward(self.params, passages, np.zeros(1, np.int64), np.zeros(len(passages), np.int64))[0][0])


def _forward(params: list[np.ndarray], passages: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> tuple:
    """Scores of texts whose passages begin at `starts`, and what training needs besides."""
    encode, shift, to_tanh, to_gate, attend, read, bias = params
    hidden = np.tanh(passages @ encode + shift)
    tanh, gate = np.tanh(hidden @ to_tanh), 1 / (1 + np.exp(-np.clip(hidden @ to_gate, -30, 30)))
    pull = (tanh * gate) @ attend
    weight = np.exp(pull - np.maximum.reduceat(pull, starts)[owner])
    weight /= np.add.reduceat(weight, starts)[owner]
    text = np.add.reduceat(weight[:, None] * hidden, starts)
    score = 1 / (1 + np.exp(-np.clip(text @ read + bias, -30, 30)))
    return score, text, weight, hidden, tanh, gate


def _slopes(params: list[np.ndarray], passages: np.ndarray, starts: np.ndarray, owner: np.ndarray, labels) -> list:
    """Slopes of the mean logistic loss by every parameter."""
    _, _, to_tanh, to_gate, attend, read, _ = params
    score, text, weight, hidden, tanh, gate = _forward(params, passages, starts, owner)
    error = (score - labels) / len(labels)
    to_text = np.outer(error, read)[owner]
    to_weight = (hidden * to_text).sum(1)
    to_pull = weight * (to_weight - np.add.reduceat(weight * to_weight, starts)[owner])
    to_both = np.outer(to_pull, attend)
    before_tanh, before_gate = to_both * gate * (1 - tanh**2), to_both * tanh * gate * (1 - gate)
    to_hidden = weight[:, None] * to_text + before_tanh @ to_tanh.T + before_gate @ to_gate.T
    before_hidden = to_hidden * (1 - hidden**2)
    return [
        passages.T @ before_hidden,
        before_hidden.sum(0),
        hidden.T @ before_tanh,
        hidden.T @ before_gate,
        (tanh * gate).T @ to_pull,
        text.T @ error,
        error.sum(keepdims=True),
    ]


def train(
    texts: list[np.ndarray],
    labels: list[int],
    width: int = 24,
    attention: int = 12,
    passes: int = 25,
    batch: int = 128,
    decay: float = 1e-4,
    seed: int = 5,
) -> QualityModel:
    """Fit on texts given as `encode_passages` rows, with labels 0 and 1."""
    rng = np.random.default_rng(seed)
    shapes = [(FEATURES, width), (width,), (width, attention), (width, attention), (attention,), (width,), (1,)]
    params = [rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32) for shape in shapes]
    if len(set(labels)) < 2:
        share = (sum(labels) + 1e-3) / (len(labels) + 2e-3)
        params = [np.zeros_like(p) for p in params]
        params[-1][:] = np.log(share / (1 - share))
        return QualityModel(params, np.zeros(FEATURES), np.ones(FEATURES))
    params[-1][:] = 0
    rows = np.concatenate(texts)
    mean, scale = rows.mean(0), rows.std(0) + 0.02
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    labels, step = np.asarray(labels, np.float32), 0
    steps = passes * -(-len(texts) // batch)
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for first in range(0, len(texts), batch):
            chosen = order[first : first + batch]
            sizes = np.array([len(texts[i]) for i in chosen])
            passages = (np.concatenate([texts[i] for i in chosen]) - mean) / scale
            starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(chosen)), sizes)
            step += 1
            rate = 0.01 * (1 - (step - 1) / steps)
            for p, slope, (first_moment, second) in zip(
                params, _slopes(params, passages, starts, owner, labels[chosen]), moments
            ):
                first_moment += 0.1 * (slope - first_moment)
                second += 0.01 * (slope**2 - second)
                p -= rate * (first_moment / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8) + decay * p)
    return QualityModel(params, mean, scale)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by its id's checksum."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 24 << 20) -> QualityModel:
    """Train on labelled documents (doc_id, text; doc_id, quality) that are not held out.

    The sample has the first `max_rows` labelled ids by hash, and of their
    texts as many as fit into `max_bytes`. A document with several labels takes
    the largest, one with several rows any of them. Without both labels the
    score of every text is the share of label 1, or one half without any.
    """
    known = labels.where("quality in (0, 1)").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    path = fresh_dir(docs.sparkSession, "quality-sample")
    texts = docs.select("doc_id", text_bytes("text").alias("text"))
    texts.join(F.broadcast(chosen), "doc_id").write.parquet(path)
    sample = docs.sparkSession.read.parquet(path).dropDuplicates(["doc_id"])
    ids, left = [], max_bytes
    for row in sample.select("doc_id", F.length("text").alias("size")).orderBy(F.xxhash64("doc_id")).collect():
        if row.size <= left:
            ids.append(row.doc_id)
            left -= row.size
    passages, marks = [], []
    for row in sample.where(F.col("doc_id").isin(ids)).orderBy("doc_id").toLocalIterator():
        passages.append(encode_passages(bytes(row.text)))
        marks.append(row.quality)
    return train(passages, marks)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs` (doc_id, text).

    `predicted` is 1 from a score of 0.7. Only the text is read for a score; a
    null text counts as empty. Repeated rows are scored once each, other
    columns of both tables are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def run(batches):
        model = shared.value
        for ids, held, texts in batches:
            scores = [model.score(text) for text in texts]
            yield [ids, held, scores, [int(score >= 0.7) for score in scores]]

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")), text_bytes("text"))
    return map_columns(rows, run, "doc_id long, held_out boolean, score double, predicted int")
