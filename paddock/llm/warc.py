"""Write pages as WARC archives, read them back, and index their captures.

Pages with equal payloads are stored once: the one with the smallest id is a
response record, the others are revisit records that refer to it and keep only
the HTTP head. Archives are written by Spark's text writer with the end mark of
WARC records as line separator, so a lost task leaves nothing behind.

Each archive yields one run of captures, sorted by URL key and time. To bring all
runs into one order, they are cut into blocks at the borders of key ranges, and
each task gets the blocks of one range by their first captures. It merges them with a
tree of losers that takes up a block when its turn comes, so it holds only blocks
that overlap. Captures themselves are never sorted again.
"""

import base64
import hashlib
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import map_columns

END = b"\r\n\r\n"
CAPTURES = (
    "url_key string, captured_at string, page_id long, record_type string, payload_digest string, "
    "payload_bytes long, refers_to long, archive string, position long"
)
# Captures in a range, the most ranges, and captures in a block.
MERGE_ROWS, MAX_RANGES, BLOCK_ROWS = 50_000, 10_000, 2_000


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's bytes in upper-case base32: every 5 hexadecimal digits give 4 characters."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, path: str, crawl_start: str = "2024-01-01 00:00:00", min_revisit_bytes: int = 0, file_rows: int = 5000
) -> None:
    """Write one record for each row of `pages` (page_id, url, html) as gzipped archives below `path`.

    A null html is an empty payload, a null url an empty one. Payloads below
    `min_revisit_bytes` are always stored in full. Pages carry no time of
    capture, so each gets the start of the crawl plus its id in seconds. Rows
    that repeat an id are written once each.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        payload.alias("payload"),
        base32_sha1(payload).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    first = rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    rows = rows.join(first.where("first is not null"), "digest", "left")
    revisit = (F.col("size") >= min_revisit_bytes) & (F.col("page_id") != F.col("first"))
    kind = F.when(revisit, "revisit").otherwise("response")
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    identity = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    time = F.date_format(F.timestamp_seconds(F.unix_timestamp(F.lit(crawl_start)) + F.coalesce("page_id", F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    refers = F.when(
        revisit,
        F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            "first",
            F.lit(">"),
        ),
    ).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind,
        F.lit("\r\nWARC-Record-ID: <urn:page:"), identity,
        F.lit(">\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Date: "), time,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest", refers,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(head) + F.octet_length(body)).cast("string"),
        F.lit("\r\n\r\n"), head, body,
    )
    writer = rows.select(record.alias("record")).write.option("lineSep", END.decode()).option("maxRecordsPerFile", file_rows)
    writer.option("compression", "gzip").text(path)


def _inflate(content: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    unzip = zlib.decompressobj(31)
    for start in range(0, len(content), step):
        yield unzip.decompress(content[start : start + step])
    yield unzip.flush()


def read_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position in the unzipped archive, header fields, block) of each record."""
    held, position, chunks = b"", 0, _inflate(content)

    def fill(n: int) -> bool:
        nonlocal held
        parts, size = [held], len(held)
        while size < n and (chunk := next(chunks, None)) is not None:
            parts.append(chunk)
            size += len(chunk)
        held = b"".join(parts)
        return size >= n

    while fill(1):
        while (end := held.find(END)) < 0 and fill(len(held) + 1):
            pass
        lines = held[:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start, size = end + len(END), int(fields["Content-Length"])
        if lines[0] != "WARC/1.1" or not fill(start + size + len(END)):
            raise ValueError(f"broken record at {position}")
        yield position, fields, held[start : start + size]
        held = held[start + size + len(END) :]
        position += start + size + len(END)


def url_key(url: str) -> str:
    """The host's labels from the last on, then the path and query, all in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


class LoserTree:
    """Merge sorted lists; each inner node holds the loser of the match between its two sides."""

    def __init__(self, runs: list[list], key):
        self.runs, self.key = [iter(run) for run in runs] or [iter(())], key
        self.size = len(self.runs)
        self.heads = [self._next(i) for i in range(self.size)]
        self.losers = [-1] * self.size
        self.winner = self._play(1)

    def _next(self, i: int):
        row = next(self.runs[i], None)
        return (1,) if row is None else (0, self.key(row), i, row)

    def add(self, run: list) -> None:
        """Take up another sorted list, in the place of one that is used up if there is any."""
        place = next((i for i, head in enumerate(self.heads) if head[0]), self.size)
        if place == self.size:
            self.size += 1
            for slots in (self.runs, self.heads, self.losers):
                slots.append(None)
        self.runs[place] = iter(run)
        self.heads[place] = self._next(place)
        self.winner = self._play(1)

    def _play(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        a, b = self._play(2 * node), self._play(2 * node + 1)
        if self.heads[b] < self.heads[a]:
            a, b = b, a
        self.losers[node] = b
        return a

    def until(self, key: tuple | None = None) -> Iterator:
        """The rows in order, up to the first whose key is not below `key`."""
        while self.heads[self.winner][0] == 0 and (key is None or self.heads[self.winner][1] < key):
            best = self.winner
            yield self.heads[best][3]
            self.heads[best] = self._next(best)
            node = (best + self.size) // 2
            while node:
                if self.heads[self.losers[node]] < self.heads[best]:
                    self.losers[node], best = best, self.losers[node]
                node //= 2
            self.winner = best


def _order(row: tuple) -> tuple:
    return row[0], row[1], -1 if row[2] is None else row[2], row[7], row[8]


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives below `path`, each archive's sorted by URL key and time.

    Payload length and digest are those of the full payload. A stored payload
    that does not have its digest raises an error.
    """

    def run(batches):
        for names, contents in batches:
            for name, content in zip(names, contents):
                found = []
                for position, fields, block in read_records(content):
                    head, _, payload = block.partition(END)
                    size = int(head.rsplit(b": ", 1)[1])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = fields["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{name}: payload at {position} does not match its digest")
                    key, page = url_key(fields["WARC-Target-URI"]), _page(fields["WARC-Record-ID"])
                    refers = _page(fields.get("WARC-Refers-To"))
                    found.append((key, fields["WARC-Date"], page, kind, digest, size, refers, name, position))
                yield list(zip(*sorted(found, key=_order)))

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_columns(archives, run, CAPTURES, max_bytes=1)


def range_borders(captures: DataFrame, n: int) -> list[tuple]:
    """First keys of all ranges but the first, from a sample of `n` captures; they only balance the ranges."""
    ranges = min(n // MERGE_ROWS + 1, MAX_RANGES)
    if ranges == 1:
        return []
    keys = [F.coalesce("url_key", F.lit("")).alias("url_key"), "captured_at", F.coalesce("page_id", F.lit(-1)).alias("page_id")]
    sample = captures.sample(min(1.0, 100 * ranges / n), seed=1).select(*keys)
    dealt = sample.repartitionByRange(ranges, *sample.columns).groupBy(F.spark_partition_id())
    return sorted(tuple(row.first) for row in dealt.agg(F.min(F.struct(*sample.columns)).alias("first")).collect())[1:]


def merge_captures(captures: DataFrame, n: int) -> DataFrame:
    """`n` captures of all archives in one order by URL key, time and page id.

    Captures that agree in these are ordered by archive and position. They are
    expected as `read_captures` gives them, each archive's in order; others come
    out right too, in smaller blocks. Null page ids come first.
    """
    borders, names = range_borders(captures, n), [field.split()[0] for field in CAPTURES.split(", ")]
    kinds = [pa.int64() if field.endswith("long") else pa.string() for field in CAPTURES.split(", ")]

    def cut(batches):
        for batch in batches:
            starts, firsts, ranges, last = [], [], [], None
            for i, row in enumerate(zip(*(column.to_pylist() for column in batch.columns))):
                key = _order(row)
                place = bisect_right(borders, key[:3])
                if last is None or key < last or place != ranges[-1] or i - starts[-1] == BLOCK_ROWS:
                    starts.append(i)
                    firsts.append(key)
                    ranges.append(place)
                last = key
            if starts:
                rows = pa.StructArray.from_arrays(batch.columns, names)
                blocks = pa.ListArray.from_arrays(pa.array([*starts, batch.num_rows], pa.int32()), rows)
                first = [pa.array(column) for column in zip(*firsts)]
                yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), *first, blocks], ["range", *order, "block"])

    def merge(batches):
        tree, rows = LoserTree([], _order), []

        def packed():
            done = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
            rows.clear()
            return done

        for batch in batches:
            for *first, block in zip(*(batch[name].to_pylist() for name in order), batch["block"]):
                for row in tree.until(tuple(first)):
                    rows.append(row)
                    if len(rows) == BLOCK_ROWS:
                        yield packed()
                tree.add(list(zip(*(column.to_pylist() for column in block.values.flatten()))))
        for row in tree.until():
            rows.append(row)
            if len(rows) == BLOCK_ROWS:
                yield packed()
        if rows:
            yield packed()

    order = ["first_key", "first_time", "first_page", "first_archive", "first_position"]
    fields = ", ".join(field.replace(" ", ": ") for field in CAPTURES.split(", "))
    schema = "range int, first_key string, first_time string, first_page long, first_archive string, first_position long"
    blocks = captures.select(*names).mapInArrow(cut, f"{schema}, block array<struct<{fields}>>")
    dealt = blocks.repartitionById(len(borders) + 1, F.col("range")).sortWithinPartitions(*order)
    return dealt.select(*order, "block").mapInArrow(merge, CAPTURES)
