"""Pack documents into training sequences that never cross a document.

A document of n tokens is cut into pieces whose lengths are the powers of two
that make up n (full sequences first). Every piece is a sequence of its own;
sequences of one length form a bucket, and a training batch takes its sequences
from one bucket. Nothing is padded.
"""

import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import map_columns
from paddock.llm.token_ids import encoder

END_ID = 1
# Parts that a bucket of equal lengths is dealt in, so that no task gets all of it.
SHARES = 1024


def binary_pieces(n: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of n tokens; `longest` is a power of two."""
    start = 0
    while start < n:
        length = min(longest, 1 << (n - start).bit_length() - 1)
        yield start, length
        start += length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = 2048,
    with_ids: bool = False,
) -> DataFrame:
    """One row for each piece of each row of `docs`.

    A document's tokens are those of its text (null reads as empty) and an end
    token. `start` and `length` place the piece in them, `sequence_id` names
    its sequence, which holds nothing else, so `offset` is 0. With `with_ids`
    the column `ids` has the piece's ids as little-endian unsigned 32-bit
    integers. Repeated rows are packed once each.

    The rows are dealt to tasks by length and a share of the documents and
    sorted by length there: stored as Parquet, a filter on `length` reads little
    more than its bucket.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError("longest must be a power of two")
    end = END_ID.to_bytes(4, "little")

    def run(batches):
        encode = encoder(tokenizer_path).encode
        for doc_ids, texts in batches:
            rows = []
            for doc_id, text in zip(doc_ids, texts):
                ids = encode(text) + end
                total = len(ids) // 4
                for start, length in binary_pieces(total, longest):
                    piece = ids[4 * start : 4 * (start + length)]
                    row = (doc_id, start, length, zlib.crc32(piece), total)
                    rows.append((*row, piece) if with_ids else row)
            yield list(zip(*rows))

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    rows = docs.select(F.col(f"`{id_col}`").cast("long"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    return (
        map_columns(rows, run, schema)
        .repartition("length", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SHARES)))
        .sortWithinPartitions("length", "doc_id", "start")
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )
