"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is 1 when it is set in more than half of the hashes of a
text's word shingles. To find fingerprints that differ in few bits, each one is
mapped to the bit counts of its 16 four-bit segments. The Manhattan distance of
two such vectors never exceeds the number of differing bits, so fingerprints
within two bits have vectors within two steps and share a grid cell at most one
step from both. Joining on those cells finds every candidate; an exact bit
count then decides.
"""

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.graph import connected_components
from paddock.functions.joins import never_broadcast
from paddock.llm.batches import map_columns, text_bytes
from paddock.session import fresh_dir

SEED = 42
SEGMENTS = 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of one text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, SEED) for run in map(b" ".join, runs)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, fp) for every row of `docs`."""

    def run(batches):
        for ids, texts in batches:
            yield [ids, [fingerprint(text, shingle) for text in texts]]

    rows = docs.select(F.col(f"`{id_col}`").cast("long"), text_bytes(text_col))
    return map_columns(rows, run, "doc_id long, fp long")


def _grid_cells(fp: Column) -> Column:
    """The cells at most one step from the fingerprint's segment bit counts.

    The 16 counts (0 to 4) are held in the hexadecimal digits of one long.
    """
    counts = sum(
        (F.shiftrightunsigned(fp, i).bitwiseAND(F.lit(0x1111111111111111)) for i in range(1, 4)),
        fp.bitwiseAND(F.lit(0x1111111111111111)),
    )
    near = [counts]
    for i in range(SEGMENTS):
        digit = F.shiftrightunsigned(counts, 4 * i).bitwiseAND(F.lit(15))
        near.append(F.when(digit > 0, counts - F.lit(1 << 4 * i)))
        near.append(F.when(digit < 4, counts + F.lit(1 << 4 * i)))
    return F.array_compact(F.array(*near))


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of `distinct.fp` that differ in at most `max_bits` (up to 2) bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    cells = distinct.select("fp", F.explode(_grid_cells(F.col("fp"))).alias("cell"))
    left, right = cells.withColumnRenamed("fp", "a"), cells.withColumnRenamed("fp", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return left.join(never_broadcast(right), "cell").where(close).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    `component_id` is the smallest id reachable over links of at most
    `max_bits` differing bits. Texts without words share fingerprint zero.
    Rows that repeat an id are kept; rows with a null id get a component only
    through others with the same or a linked fingerprint.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    fingerprints(docs, id_col, text_col, shingle).write.parquet(path)
    stored = spark.read.parquet(path)
    first = stored.groupBy("fp").agg(F.min("doc_id").alias("first"))
    pairs = linked_fingerprints(first.select("fp"), max_bits)
    groups = connected_components(pairs)
    # Components of fingerprints; each takes the smallest document id in it.
    member = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    lowest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = member.join(lowest, "component").select("fp", "component_id")
    return stored.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that keep one document of each near-duplicate group: the smallest id.

    Rows with a null id are kept, since nothing tells them apart.
    """
    found = near_duplicates(docs, id_col, text_col).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(found.withColumnRenamed("doc_id", id_col), id_col, "left_anti").select(docs.columns)
