"""Removal of repeated passages by content-defined chunking.

A gear hash rolls over the text: each step shifts it by eight bits and adds the byte's number from a
table, so it depends on the last eight bytes alone. A text is cut before the eight bytes whose hash is the
smallest among ``REACH`` neighbours.
Equal passages are thus cut alike wherever they stand, an insertion changes only the chunks near
it, and no stretch goes long without a cut. What is compared are stretches of neighbouring
chunks that just reach a minimum length, so common words and short phrases stay. With 80 bytes
as the minimum, every shared passage of 140 bytes or more has such a stretch inside it.

A stretch repeats if a document of smaller id has one of equal digest. Digests travel packed,
many to a row, and each task that reads documents first settles what repeats among them, so a
passage that very many documents share is sent once per pack.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

#: Places among which the smallest hash makes a cut, and the most bytes that a chunk then has:
#: a cut inside a UTF-8 character moves behind it.
REACH = 16
LONGEST = REACH + 10
MIN_REPEAT_BYTES = 80
#: A random 64-bit number for each byte.
GEAR = np.array([xxh64_intdigest(bytes([byte])) for byte in range(256)], dtype=np.uint64)
#: Bytes of text whose digests are packed together, and bytes of text for each bucket of digests.
PACK_BYTES, BUCKET_BYTES = 1 << 24, 1 << 23


def gear_hashes(raw: np.ndarray) -> np.ndarray:
    """Gear hash of every eight bytes in a row: ``h = (h << 8) + GEAR[byte]``, rolled over all places at once."""
    rolled = GEAR[raw]
    for width in (1, 2, 4):
        rolled = (rolled[:-width] << np.uint64(8 * width)) + rolled[width:]
    return rolled


def cut_points(data: bytes) -> np.ndarray:
    """Ends of the chunks of ``data``, never inside a UTF-8 character."""
    if len(data) < REACH + 8:
        return np.array([len(data)] if data else [], dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)
    word = gear_hashes(raw)
    low = (word & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(word), dtype=np.uint64)
    for step in (1, 2, 4, 8):
        low = np.minimum(low[:-step], low[step:])
    ends = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = ends[np.flatnonzero(np.diff(ends, prepend=0))]
    if not data.isascii():
        characters = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        ends = characters[np.searchsorted(characters, ends)]
    return np.unique(np.append(ends, len(raw)))


def stretches(ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the shortest stretch of ``least`` bytes from each cut, and of the last one."""
    edges = np.append(0, ends)
    if edges[-1] < least:
        return edges[:0], edges[:0]
    stop = np.searchsorted(edges, edges + least)
    start = np.flatnonzero(stop < len(edges))
    last = np.searchsorted(edges, edges[-1] - least, side="right") - 1
    return edges[np.append(start, last)], edges[np.append(stop[start], len(edges) - 1)]


def _digests(data: bytes, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Two numbers for each stretch: one to compare and one to choose the bucket."""
    joined = b"".join([xxh3_128_digest(data[a:b]) for a, b in zip(start.tolist(), stop.tolist())])
    return np.frombuffer(joined, dtype="<i8").reshape(-1, 2)


def _by_document(doc: np.ndarray, digest: np.ndarray) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(doc, kind="stable")
    doc, digest = doc[order], digest[order]
    starts = np.flatnonzero(np.diff(doc, prepend=doc[:1] - 1))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(doc)]):
        yield int(doc[a]), digest[a:b].tobytes()


def _first_and_repeated(doc: np.ndarray, digest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the smallest document of each digest, and of the digests in other documents."""
    order = np.lexsort((doc, digest))
    doc, digest = doc[order], digest[order]
    new = np.append(True, digest[1:] != digest[:-1])
    other = np.append(True, doc[1:] != doc[:-1]) | new
    smallest = doc[new][np.cumsum(new) - 1]
    return order[new], order[other & (doc != smallest)]


DIGEST_SCHEMA = pa.schema([("bucket", pa.int32()), ("doc", pa.int64()), ("docs", pa.binary()), ("digests", pa.binary())])


def _packed(buckets: int, parts: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """One row per bucket with digests to compare, and one per document with those that repeat."""
    doc = np.repeat(np.array([d for d, _ in parts], dtype=np.int64), [len(found) for _, found in parts])
    digest, spread = np.concatenate([found for _, found in parts]).T
    first, repeated = _first_and_repeated(doc, digest)
    rows = [{"bucket": d % buckets, "doc": d, "digests": found} for d, found in _by_document(doc[repeated], digest[repeated])]
    bucket = spread[first] % buckets
    order = np.lexsort((doc[first], bucket))
    first, edges = first[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        sent = first[edges[b] : edges[b + 1]]
        # All first bytes come first: the many zero bytes then compress to nothing.
        docs = np.diff(doc[sent], prepend=0).view("u1").reshape(-1, 8).T.tobytes()
        rows.append({"bucket": b, "docs": docs, "digests": digest[sent].tobytes()})
    return pa.RecordBatch.from_pylist(rows, schema=DIGEST_SCHEMA)


def _deal_digests(buckets: int, least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = text.as_py().encode()
            if len(data) >= least:
                waiting.append((doc, _digests(data, *stretches(cut_points(data), least))))
                size += len(data)
            if size >= PACK_BYTES:
                yield _packed(buckets, waiting)
                waiting, size = [], 0
    if waiting:
        yield _packed(buckets, waiting)


def _compare_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Digests of each document that a smaller one has too, with those known before."""
    known = rows[rows["docs"].isna()]
    docs = [np.repeat(known["doc"].to_numpy(dtype=np.int64), known["digests"].str.len() // 8)]
    digests = [np.frombuffer(b"".join(known["digests"]), dtype="<i8")]
    rows = rows[rows["docs"].notna()]
    if len(rows):
        doc = np.concatenate([np.cumsum(np.frombuffer(docs, dtype="u1").reshape(8, -1).T.copy().view("<i8")[:, 0]) for docs in rows["docs"]])
        digest = np.frombuffer(b"".join(rows["digests"]), dtype="<i8")
        _, repeated = _first_and_repeated(doc, digest)
        docs.append(doc[repeated])
        digests.append(digest[repeated])
    return pd.DataFrame({"doc": np.concatenate(docs), "digest": np.concatenate(digests)})


def _without(data: bytes, repeated: np.ndarray | None, least: int) -> tuple[int, int, int, bytes]:
    """Chunks, removed bytes, removed stretches and the rest of one text."""
    ends = cut_points(data)
    if repeated is None:
        return len(ends), 0, 0, data
    start, stop = stretches(ends, least)
    found = np.isin(_digests(data, start, stop)[:, 0], repeated)
    change = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(change, start[found], 1)
    np.add.at(change, stop[found], -1)
    removed = np.cumsum(change[:-1]) > 0
    spans = np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) > 0)
    return len(ends), int(removed.sum()), spans, np.frombuffer(data, dtype=np.uint8)[~removed].tobytes()


def _clean(names: list[str], least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    for batch in batches:
        texts = [text.as_py().encode() for text in batch.column(1)]
        results = zip(*(_without(data, digests.values.to_numpy() if digests.is_valid else None, least) for data, digests in zip(texts, batch.column(2)))) if texts else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, texts), pa.int64()), *(pa.array(column, kind) for column, kind in zip(results, kinds))], names=names
        )


def remove_repeated_chunks(docs: DataFrame, min_repeat_bytes: int = MIN_REPEAT_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove stretches of chunks, of at least ``min_repeat_bytes``, that a document of smaller id has.

    One row per input row: ``id_col``, ``n_bytes``, ``n_chunks``, ``n_removed``, ``n_spans``
    (removed stretches) and ``kept`` (the remaining bytes, valid UTF-8). Repeats within one
    document stay. Null and empty texts have no chunks. Rows without an id take no part and stay
    whole; rows that repeat an id must repeat its text. ``id_col`` is a long; other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    named = rows.where("doc IS NOT NULL")
    total = named.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(1, total // BUCKET_BYTES)
    dealt = named.mapInArrow(partial(_deal_digests, buckets, min_repeat_bytes), "bucket int, doc long, docs binary, digests binary")
    repeated = dealt.groupBy("bucket").applyInPandas(_compare_bucket, "doc long, digest long")
    found = repeated.groupBy("doc").agg(F.collect_list("digest").alias("digests"))
    joined = rows.join(found, "doc", "left").select("doc", "text", "digests")
    columns = [id_col, "n_bytes", "n_chunks", "n_removed", "n_spans", "kept"]
    return joined.mapInArrow(
        partial(_clean, columns, min_repeat_bytes), f"`{id_col}` long, n_bytes long, n_chunks long, n_removed long, n_spans long, kept binary"
    )
