"""Write token sequences in a shuffled training order that can be read in sequence.

Documents become one stream of token ids for each input partition, cut into
sequences of fixed length, which are stored once and counted there. A keyed Feistel network permutes the numbers of all
sequences: it scrambles a slightly larger range, and a number that leaves the
wanted range is scrambled again until it is back. So every sequence knows its
place in the training order without a sort over all of them. Each shard is one
range of places and one file of fixed-size records; a place gives the shard and
the byte to read from, so training can stop and go on anywhere.
"""

import re
import struct
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import map_columns
from paddock.llm.token_ids import encoder
from paddock.session import fresh_dir

END_ID = 49407
SHARD_ROWS = 2048
# Words whose ids a Python worker keeps, about 80 MB: rare ones come back too, and encoding them anew takes longest.
KEPT_WORDS = 400_000


class Permutation:
    """A keyed one-to-one map of 0 .. n-1 onto itself."""

    def __init__(self, n: int, key: int, rounds: int = 6):
        self.n, self.bits = n, max(1, ((max(n, 2) - 1).bit_length() + 1) // 2)
        self.keys = np.random.default_rng(key).integers(0, 1 << 63, rounds, dtype=np.uint64)

    def _rounds(self, x: np.ndarray, keys: np.ndarray, back: bool) -> np.ndarray:
        half, mask = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        left, right = x >> half, x & mask
        for key in keys:
            source = left if back else right
            mixed = (source + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32) & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        return left << half | right

    def _walk(self, x, keys: np.ndarray, back: bool) -> np.ndarray:
        out = self._rounds(np.asarray(x, dtype=np.uint64), keys, back)
        while (outside := out >= self.n).any():
            out[outside] = self._rounds(out[outside], keys, back)
        return out.astype(np.int64)

    def place(self, number) -> np.ndarray:
        """Places in the training order of the numbered sequences."""
        return self._walk(number, self.keys, False)

    def number(self, place) -> np.ndarray:
        """The sequences at the given places."""
        return self._walk(place, self.keys[::-1], True)


def _sequences(batches, encode, size: int) -> Iterator[tuple[bytes, int, int]]:
    """(ids, number of real ids, documents that end there) of a partition's texts as one stream.

    Each has `size` bytes of ids; the last is filled up with end ids.
    """
    end, held, ends = END_ID.to_bytes(2, "little"), b"", []
    for (texts,) in batches:
        parts, at = [held], len(held)
        for text in texts:
            parts.append(encode(text) + end)
            at += len(parts[-1])
            ends.append(at)
        held, done = b"".join(parts), 0
        for start in range(0, len(held) - size + 1, size):
            last = bisect_right(ends, start + size)
            yield held[start : start + size], size // 2, last - done
            done = last
        whole = len(held) // size * size
        held, ends = held[whole:], [at - whole for at in ends[done:]]
    if held:
        yield held + end * ((size - len(held)) // 2), len(held) // 2, len(ends)


def write_training_order(
    docs: DataFrame, path: str, tokenizer_path: str, key: int = 1, length: int = 2048, text_col: str = "text"
) -> int:
    """Write the shards of all texts below `path`; returns the number of sequences.

    A record is `length` ids, the number of real ones among them and the number
    of documents that end there, all as little-endian unsigned 16-bit integers,
    and a line feed. A null text counts as empty; an empty one is an end id.
    Repeated rows are written once each; columns other than `text_col` are
    ignored. Without rows nothing is written.
    """
    spark, stored = docs.sparkSession, fresh_dir(docs.sparkSession, "sequences")

    def cut(batches):
        task, number, held = TaskContext.get().partitionId(), 0, []
        encode = encoder(tokenizer_path, 2, KEPT_WORDS).encode
        for ids, real, ended in _sequences(batches, encode, 2 * length):
            held.append(ids + real.to_bytes(2, "little") + ended.to_bytes(2, "little"))
            if len(held) == 512:
                yield [[task] * 512, list(range(number, number + 512)), held]
                number, held = number + 512, []
        yield [[task] * len(held), list(range(number, number + len(held))), held]

    texts = docs.select(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    cut_texts = map_columns(texts, cut, "task long, number long, record binary")
    cut_texts.write.option("compression", "zstd").parquet(stored)
    sequences = spark.read.parquet(stored)
    starts, n = {}, 0
    for task, found in sorted(map(tuple, sequences.groupBy("task").count().collect())):
        starts[task] = n
        n += found
    if not n:
        return 0
    order = Permutation(n, key)

    def place(batches):
        for tasks, numbers, records in batches:
            yield [order.place([starts[task] + number for task, number in zip(tasks, numbers)]), records]

    placed = map_columns(sequences, place, "place long, record binary")
    placed = placed.repartitionById(-(-n // SHARD_ROWS), (F.col("place") / SHARD_ROWS).cast("int"))
    placed = placed.sortWithinPartitions("place")
    placed.select(F.col("record").cast("string")).write.option("lineSep", "\n").text(path)
    return n


def read_training_order(spark: SparkSession, path: str, length: int = 2048, first: int = 0) -> DataFrame:
    """(place, shard, ids, n_ids, n_documents) of the sequences from place `first` on.

    `n_ids` counts the ids before the filling, `n_documents` the documents that end in a sequence.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    stride, shard_of = 2 * length + 5, lambda name: int(re.search(r"part-(\d+)", name)[1])

    def read(batches):
        for names, contents in batches:
            for name, content in zip(names, contents):
                shard = shard_of(name)
                skip = max(0, first - shard * SHARD_ROWS)
                starts = range(skip * stride, len(content), stride)
                places = [shard * SHARD_ROWS + start // stride for start in starts]
                ids = [content[start : start + 2 * length] for start in starts]
                marks = [struct.unpack_from("<HH", content, start + 2 * length) for start in starts]
                yield [places, [shard] * len(places), ids, [real for real, _ in marks], [ended for _, ended in marks]]

    source = spark.read.format("binaryFile")
    if first:
        source = source.load([row.path for row in files.collect() if (shard_of(row.path) + 1) * SHARD_ROWS > first])
    else:
        source = source.load(path)
    return map_columns(source.select("path", "content"), read, "place long, shard long, ids binary, n_ids long, n_documents long")


def describe_order(sequences: DataFrame, n: int, key: int = 1) -> DataFrame:
    """(place, shard, sequence, n_ids, n_documents, ids_crc32) of written sequences.

    `sequence` numbers them as they stood in the input.
    """
    order = Permutation(n, key)

    def run(batches):
        for places, shards, ids, real, ended in batches:
            yield [places, shards, order.number(places), real, ended, [zlib.crc32(x) for x in ids]]

    schema = "place long, shard long, sequence long, n_ids long, n_documents long, ids_crc32 long"
    return map_columns(sequences, run, schema)
