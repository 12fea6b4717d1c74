"""Remove passages that repeat across documents, byte for byte.

A byte goes when it lies in a run of `size` bytes that also starts in a document
with a smaller id. All such runs are found, without comparing documents in
pairs:

1. Every run of `size` bytes is assigned to the smallest hash among the short
   strings in it. Equal runs share it, wherever they stand, and neighbouring
   runs mostly do, so a document becomes a few *stretches*, each with its hash
   (key) and a cryptographic hash of all its bytes.
2. Stretches meet by key. Of equal ones, all but those of the smallest document
   are repeats. Stretches that share the key but not all bytes stay undecided;
   they lie at the edges of repeated passages.
3. The bytes of undecided stretches are fetched, and all runs in them are
   brought into suffix order by comparing prefix hashes. Equal neighbours
   are verified byte by byte, and again the smallest document keeps its own.
4. The spans found are joined to the documents and cut out.

Stretches travel in packed columns, many to a row, dealt over as many buckets as
the total text length needs. Repeats within one batch are settled before the
shuffle, so a passage in very many documents adds one entry for each batch.
"""

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paddock.llm.batches import map_columns, text_bytes
from paddock.llm.suffixes import PrefixHash, sort_positions

# Packed columns: stretch key, hash of its bytes, document id, checksum of the
# document's text (tells rows with one id apart), first byte, and length.
KINDS = {"keys": "<u8", "contexts": "<u8", "docs": "<i8", "texts": "<u4", "starts": "<u4", "lengths": "<u4"}
# Bytes of each number that are sent. 40 bits of a key, with its bucket, and 48 of
# a context tell stretches apart; 16 of a checksum, rows with one id.
SENT = {"keys": 5, "contexts": 6, "docs": 8, "texts": 2, "starts": 4, "lengths": 4}
PACKED = "bucket long, " + ", ".join(f"{name} binary" for name in KINDS) + ", data binary"
ARROW_PACKED = pa.schema([("bucket", pa.int64()), *((name, pa.binary()) for name in (*KINDS, "data"))])

SLICE = 2 << 20
BUCKET_BYTES = 6 << 20

Columns = dict[str, np.ndarray]


def _take(columns: Columns, rows: np.ndarray) -> Columns:
    return {name: column[rows] for name, column in columns.items()}


def _pack(column: np.ndarray, name: str) -> bytes:
    """The column's lowest bytes, then its next ones and so on, which compress well."""
    octets = column.astype(KINDS[name]).view(np.uint8).reshape(len(column), -1)
    return octets[:, : SENT[name]].T.tobytes()


def _read(packed: list[bytes], name: str) -> np.ndarray:
    """The numbers of several packed columns."""
    total = sum(map(len, packed)) // SENT[name]
    octets, at = np.zeros((total, int(KINDS[name][-1])), np.uint8), 0
    for part in packed:
        planes = np.frombuffer(part, np.uint8).reshape(SENT[name], -1)
        octets[at : at + planes.shape[1], : SENT[name]] = planes.T
        at += planes.shape[1]
    return octets.view(KINDS[name]).reshape(-1)


def _rows(columns: Columns, buckets: np.ndarray) -> Iterator[list]:
    """Packed rows of `columns`, one for each bucket."""
    order = np.lexsort((columns["starts"], columns["docs"], buckets))
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    for part in np.split(order, cuts) if len(order) else ():
        packed = [_pack(columns[name][part], name) if name in columns else b"" for name in KINDS]
        yield [int(buckets[part[0]]), *packed, b""]


def _unpack(table: pa.Table) -> Columns:
    return {name: _read(table[name].to_pylist(), name) for name in KINDS}


def _packed_table(rows: list[list]) -> pa.Table:
    columns = list(zip(*rows)) if rows else [[] for _ in ARROW_PACKED]
    return pa.table([pa.array(c, type=f.type) for c, f in zip(columns, ARROW_PACKED)], schema=ARROW_PACKED)


def _doc_bucket(columns: Columns, n: int) -> np.ndarray:
    """The bucket of each entry's document, as a negative number from -1 down."""
    return -1 - np.mod(columns["docs"] ^ columns["texts"].astype(np.int64), n)


def _key_bucket(keys: np.ndarray, n: int) -> np.ndarray:
    return (keys % np.uint64(2**40) % np.uint64(n)).astype(np.int64)


def _digests(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A cryptographic hash of each stretch, since equal ones are removed without a look at their bytes."""
    view = memoryview(text)
    spans = zip(starts.tolist(), stops.tolist())
    return np.frombuffer(b"".join([hashlib.blake2b(view[a:b], digest_size=8).digest() for a, b in spans]), "<u8")


def stretches(parts: list[tuple[int, int, int, bytes]], size: int) -> Columns:
    """The stretches of text parts (document, checksum, first byte, bytes)."""
    text = np.frombuffer(b"".join(part[3] for part in parts), np.uint8)
    ends = np.cumsum([len(part[3]) for part in parts])
    begins = ends - [len(part[3]) for part in parts]
    short = max(1, size * 2 // 5)
    width = size - short + 1
    if len(text) < size:
        return {name: np.zeros(0, kind) for name, kind in KINDS.items()}
    prefix = PrefixHash(text)
    at = np.arange(len(text) - short + 1)
    lowest = prefix.spans(at, at + short)
    lowest ^= lowest >> np.uint64(32)
    lowest *= np.uint64(0x9E3779B97F4A7C15)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    inside = np.zeros(len(text) + 1, dtype=np.int32)
    whole = ends - begins >= size
    np.add.at(inside, begins[whole], 1)
    np.add.at(inside, ends[whole] - size + 1, -1)
    runs = np.flatnonzero(np.cumsum(inside)[: len(lowest)])
    keys = lowest[runs]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (np.diff(runs) != 1)])[: len(runs)])
    start, stop = runs[first], runs[np.append(first[1:], len(runs)) - 1] + size if len(runs) else runs
    part = np.searchsorted(ends, start, side="right")
    places = np.array([p[2] for p in parts])[part] + start - begins[part]
    return {
        "keys": keys[first],
        "contexts": _digests(b"".join(part[3] for part in parts), start, stop),
        "docs": np.array([p[0] for p in parts], dtype=np.int64)[part],
        "texts": np.array([p[1] for p in parts], dtype=np.uint32)[part],
        "starts": places,
        "lengths": stop - start,
    }


def settle(columns: Columns) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Sort stretches; mark repeats, and those whose key has other bytes elsewhere."""
    columns = _take(columns, np.lexsort((columns["docs"], columns["contexts"], columns["keys"])))
    keys, docs = columns["keys"], columns["docs"]
    if not len(keys):
        return columns, np.zeros(0, bool), np.zeros(0, bool)
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
    new_class = new_key | np.concatenate([[True], columns["contexts"][1:] != columns["contexts"][:-1]])
    key, first = np.cumsum(new_key) - 1, np.flatnonzero(new_class)
    repeated = docs > docs[first][np.cumsum(new_class) - 1]
    at = np.flatnonzero(new_key)
    mixed = (np.bincount(key[first]) > 1) & (np.minimum.reduceat(docs, at) < np.maximum.reduceat(docs, at))
    return columns, repeated, mixed[key] & ~repeated


def repeated_runs(columns: Columns, data: bytes, size: int) -> Columns:
    """Spans of the undecided stretches whose runs also start in a smaller document."""
    text = np.frombuffer(data, np.uint8)
    counts = columns["lengths"].astype(np.int64) - size + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(columns["lengths"]) - columns["lengths"]).astype(np.int64)[owner] + within
    order, same = sort_positions(text, starts, columns["keys"][owner], size)
    docs = columns["docs"][owner[order]]
    first = np.flatnonzero(~same)
    least = np.minimum.reduceat(docs, first) if len(first) else docs
    gone = np.zeros(len(owner), bool)
    gone[order] = docs > least[np.cumsum(~same) - 1]
    hits = np.flatnonzero(gone)
    begin = np.concatenate([[True], (np.diff(hits) != 1) | (np.diff(owner[hits]) != 0)])[: len(hits)]
    at = np.flatnonzero(begin)
    last = hits[np.append(at[1:], len(hits)) - 1] if len(hits) else hits
    hits = hits[at]
    spans = _take({name: columns[name] for name in ("docs", "texts")}, owner[hits])
    return spans | {"starts": columns["starts"][owner[hits]] + within[hits], "lengths": last - hits + size}


def merge_spans(starts: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """Maximal (start, end) runs of bytes that the spans cover."""
    out: list[list[int]] = []
    for start, length in sorted(zip(starts.tolist(), lengths.tolist())):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], start + length)
        else:
            out.append([start, start + length])
    return [(start, end) for start, end in out]


def _by_document(columns: Columns) -> dict[tuple[int, int], Columns]:
    order = np.lexsort((columns["texts"], columns["docs"]))
    columns = _take(columns, order)
    docs, texts = columns["docs"], columns["texts"]
    cuts = np.flatnonzero((np.diff(docs) != 0) | (np.diff(texts) != 0)) + 1
    edges = [0, *cuts.tolist(), len(docs)] if len(docs) else [0]
    return {(int(docs[a]), int(texts[a])): _take(columns, slice(a, b)) for a, b in zip(edges, edges[1:])}


def remove_repeats(
    docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text", with_rows: bool = False
) -> DataFrame:
    """What is left of each row of `docs` without repeated passages.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256, or with
    `with_rows` the given columns with the shortened text instead; a character
    cut in two is dropped from it. A null text stays null and counts as empty.
    Rows with one id are not compared with each other; rows with a null id
    keep all and are no source.
    """
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`")))).first()[0] or 0
    n = total // BUCKET_BYTES + 1
    text = text_bytes(text_col)
    checksum = F.crc32(text) % 65536
    rows = docs.select(
        (-1 - F.pmod(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(0)).bitwiseXOR(checksum), F.lit(n))).alias("b"),
        F.col(f"`{id_col}`").cast("long").alias("id"),
        text.alias("text"),
        checksum.alias("checksum"),
        *(F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(docs.columns) if with_rows and name != text_col),
        *([F.col(f"`{text_col}`").isNull().alias("no_text")] if with_rows else []),
    )

    def find_stretches(batches):
        def settled(parts):
            found, repeated, _ = settle(stretches(parts, size))
            out = [*_rows(_take(found, ~repeated), _key_bucket(found["keys"][~repeated], n))]
            gone = _take({name: found[name] for name in ("docs", "texts", "starts", "lengths")}, repeated)
            return list(zip(*out, *_rows(gone, _doc_bucket(gone, n))))

        parts, held = [], 0
        for ids, texts in batches:
            for doc_id, whole in zip(ids, texts):
                checksum = zlib.crc32(whole) % 65536
                for start in range(0, len(whole) - size + 1, SLICE):
                    part = whole[start : start + SLICE + size - 1]
                    parts.append((doc_id, checksum, start, part))
                    held += len(part)
                    if held >= SLICE:
                        yield settled(parts)
                        parts, held = [], 0
        if parts:
            yield settled(parts)

    def compare_stretches(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table.select(ARROW_PACKED.names).cast(ARROW_PACKED)
        found, repeated, edge = settle(_unpack(table))
        gone = _take({name: found[name] for name in ("docs", "texts", "starts", "lengths")}, repeated)
        open_ = _take(found, edge)
        return _packed_table([*_rows(gone, _doc_bucket(gone, n)), *_rows(open_, _doc_bucket(open_, n))])

    def split(table: pa.Table) -> tuple[Columns, Columns]:
        """Spans and undecided stretches of a document bucket."""
        decided = pa.array([not keys for keys in table["keys"].to_pylist()], pa.bool_())
        undecided = pa.array([not x for x in decided.to_pylist()], pa.bool_())
        names = ("docs", "texts", "starts", "lengths")
        spans = {name: _read(table.filter(decided)[name].to_pylist(), name) for name in names}
        return spans, _unpack(table.filter(undecided))

    def fetch_bytes(left: pa.Table, right: pa.Table) -> pa.Table:
        spans, edges = split(right)
        out = []
        if len(edges["docs"]):
            wanted = _by_document(edges)
            by_bucket: dict[int, list] = {}
            for doc_id, whole, checksum in zip(*(left[name].to_pylist() for name in ("id", "text", "checksum"))):
                columns = wanted.pop((doc_id, checksum), None)
                if columns is None:
                    continue
                pieces = [whole[a : a + b] for a, b in zip(columns["starts"].tolist(), columns["lengths"].tolist())]
                for i, bucket in enumerate(_key_bucket(columns["keys"], n).tolist()):
                    by_bucket.setdefault(bucket, []).append((pieces[i], *(columns[name][i] for name in KINDS)))
            for bucket, rows in by_bucket.items():
                data, *columns = zip(*rows)
                packed = [_pack(np.array(column, KINDS[name]), name) for name, column in zip(KINDS, columns)]
                out.append([bucket, *packed, b"".join(data)])
        if len(spans["docs"]):
            merged = [
                (*key, start, end - start)
                for key, columns in _by_document(spans).items()
                for start, end in merge_spans(columns["starts"], columns["lengths"])
            ]
            names = ("docs", "texts", "starts", "lengths")
            spans = {name: np.array(column, KINDS[name]) for name, column in zip(names, zip(*merged))}
            out += _rows(spans, _doc_bucket(spans, n))
        return _packed_table(out)

    def sort_runs(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table.select(ARROW_PACKED.names).cast(ARROW_PACKED)
        spans = repeated_runs(_unpack(table), b"".join(table["data"].to_pylist()), size)
        return _packed_table([*_rows(spans, _doc_bucket(spans, n))])

    docs_columns = docs.columns

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        spans = _by_document(split(right)[0]) if right.num_rows else {}
        digests, texts = [], []
        for doc_id, whole, checksum in zip(*(left[name].to_pylist() for name in ("id", "text", "checksum"))):
            found = spans.get((doc_id, checksum))
            gone = merge_spans(found["starts"], found["lengths"]) if found else []
            edges = [0, *(edge for span in gone for edge in span), len(whole)]
            kept = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))
            if with_rows:
                texts.append(kept.decode("utf-8", "ignore"))
            else:
                digests.append(
                    (doc_id, len(whole), len(whole) - len(kept), len(gone), hashlib.sha256(kept).hexdigest())
                )
        if with_rows:
            shown = [None if missing else text for text, missing in zip(texts, left["no_text"].to_pylist())]
            columns = {name: left[f"c{i}"] for i, name in enumerate(docs_columns) if name != text_col}
            return pa.table([pa.array(shown, pa.string()) if n == text_col else columns[n] for n in docs_columns], names)
        columns = zip(*digests)
        kinds = [pa.int64()] * 4 + [pa.string()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    if with_rows:
        result = StructType([StructField(f"c{i}", field.dataType) for i, field in enumerate(docs.schema)])
    else:
        kinds = [("doc_id", LongType()), ("n_bytes", LongType()), ("n_removed", LongType()), ("n_spans", LongType())]
        result = StructType([StructField(name, kind) for name, kind in [*kinds, ("kept_sha256", StringType())]])
    names = result.names

    sources = docs.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").cast("long"), text)
    packed = map_columns(sources, find_stretches, PACKED, SLICE)
    compared = packed.groupBy("bucket").applyInArrow(compare_stretches, PACKED)
    fetched = rows.groupBy("b").cogroup(compared.groupBy("bucket")).applyInArrow(fetch_bytes, PACKED)
    spans = fetched.groupBy("bucket").applyInArrow(sort_runs, PACKED)
    return rows.groupBy("b").cogroup(spans.groupBy("bucket")).applyInArrow(cut, result).toDF(
        *(docs_columns if with_rows else names)
    )
