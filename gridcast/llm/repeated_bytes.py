"""Removal of byte strings that an earlier document already has, by depth-limited suffix sorting.

Every position of a text starts a suffix; only its first ``WINDOW`` bytes matter. Suffixes are
ordered by passes over their digits, most significant first, and a suffix alone in its group
drops out. After the last digit, suffixes in one group are exactly the repeated strings.

To bring equal suffixes to one task without sending each position on its own, neighbouring
positions travel as a run: all that share their anchor, the gram with the smallest hash inside
the window. Equal windows have the same anchor at the same place, so the anchor decides the
task. Anchors and the bytes beside them are also the first thing compared there: most occur
once, and the suffixes around them need no sorting. Each task that reads documents first settles what repeats among
them, so a passage that very many documents share is sent once per task.

An anchor with very many different runs, as in a short line that stands in many surroundings,
would fill one task. Such anchors are found first, from a fixed share of all runs, and their windows
travel one by one, each to the task that its own bytes choose. The sample decides only where
windows are compared, never whether. Where a text repeats itself at a short distance, as in a row
of dashes, equal neighbouring runs travel as one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from gridcast.llm.tables import materialise_and_free

WINDOW, GRAM = 50, 8
GRAMS = WINDOW - GRAM + 1
#: Two runs with a window in common agree on this many bytes before their anchor or behind it.
SIDE = (WINDOW - GRAM + 1) // 2
#: Bytes of text handled at a time by a reading task, bytes of runs that it packs together, and
#: bytes of runs meant for one bucket. On workers with more memory, larger ones travel better.
CHUNK_BYTES, PACK_BYTES, BUCKET_BYTES = 1 << 20, 1 << 24, 1 << 24
#: Different runs from which on the windows of an anchor travel one by one, the number of such runs
#: that the sample holds on average, and the most anchors that every task is told of (the largest).
CROWDED_RUNS, SAMPLED_RUNS, CROWDED_ANCHORS = 1 << 16, 64, 1 << 20
#: Zero bytes behind a text, so that digits can be read at its end.
PAD = 128
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mixed(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    out = (a * MIX[0] ^ (b >> np.uint64(29))) * MIX[1] + b * MIX[2]
    out = (out ^ out >> np.uint64(32)) * MIX[0] + c * MIX[1]
    return (out ^ out >> np.uint64(29)) * MIX[2]


def digits(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, first byte most significant."""
    return np.lib.stride_tricks.sliding_window_view(text, 8)[at].view(">u8")[:, 0].astype(np.uint64)


def anchor_keys(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    head, tail = digits(text, at), digits(text, at + GRAM - 8)
    return _mixed(head, tail, head)


def runs_of(text: np.ndarray, last_window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position, number of positions and anchor of each run.

    ``last_window`` holds for every position the last one at which a window of the same
    document can start.
    """
    n = len(text) - PAD
    word = text[: n + 32].astype(np.uint64)
    for step in (1, 2, 4):
        word = word[:-step] << np.uint64(8 * step) | word[step:]
    key = _mixed(word[:n], word[GRAM - 8 : n + GRAM - 8], word[:n])
    # The smallest hash wins, the leftmost place among equal ones.
    low = (key & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    width = 1
    while width * 2 <= GRAMS:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: n - GRAMS + 1], low[GRAMS - width : n - width + 1])
    at = np.flatnonzero(np.arange(len(low)) <= last_window[: len(low)])
    anchor = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return at[first], np.diff(np.append(first, len(at))), anchor[first]


def _cycles(text: np.ndarray, start: np.ndarray, count: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First run of each series of equal runs that follow each other, and their number."""
    if not len(start):
        return start, start
    step = start[:-1] + count[:-1]
    same = np.flatnonzero((start[1:] == step) & (count[1:] == count[:-1]) & (anchor[1:] - anchor[:-1] == count[:-1]))
    for depth in range(0, WINDOW + GRAMS, 8):
        at = start[same] + np.minimum(depth, count[same] + WINDOW - 9)
        same = same[digits(text, at) == digits(text, at + count[same])]
    head = np.ones(len(start), dtype=bool)
    head[same + 1] = False
    first = np.flatnonzero(head)
    return first, np.diff(np.append(first, len(start)))


def _window_keys(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of all bytes of the window at each position."""
    key = np.zeros(len(at), dtype=np.uint64)
    for depth in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        digit = digits(text, at + depth)
        key = _mixed(key, digit, digit)
    return key


def _shared(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Indices whose key more than one document has, sorted by key."""
    if not len(key):
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(key)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
    sizes = np.diff(np.append(starts, len(key)))
    order, starts, sizes = order[np.repeat(sizes > 1, sizes)], starts[sizes > 1], sizes[sizes > 1]
    if not len(order):
        return order
    starts = np.cumsum(sizes) - sizes
    docs = doc[order]
    several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
    return order[np.repeat(several, sizes)]


def _sort_suffixes(text: np.ndarray, at: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Indices of the suffixes whose first ``WINDOW`` bytes a smaller document has too."""
    live, group = np.arange(len(at)), np.zeros(len(at), dtype=np.int64)
    for depth in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        digit = digits(text, at[live] + depth)
        order = np.lexsort((digit, group))
        live, group, digit = live[order], group[order], digit[order]
        new = np.concatenate([[True], (np.diff(group) != 0) | (np.diff(digit) != 0)])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(live)))
        keep = np.repeat(sizes > 1, sizes)
        live, group = live[keep], np.cumsum(new)[keep]
        if not len(live):
            return live
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    first = np.repeat(np.minimum.reduceat(doc[live], starts), np.diff(np.append(starts, len(live))))
    return live[doc[live] > first]


def run_codes(text: np.ndarray, start: np.ndarray, count: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """A hash of all bytes of each run and of its anchor's place."""
    code, length = anchor_keys(text, anchor) + (anchor - start).astype(np.uint64), count + WINDOW - 1
    for depth in range(0, int(length.max(initial=0)), 8):
        beyond = np.clip(depth + 8 - length, 0, 8).astype(np.uint64) * np.uint64(8)
        digit = digits(text, np.minimum(start + depth, len(text) - 8))
        code = _mixed(code, np.where(beyond < 64, digit >> (beyond & np.uint64(63)), np.uint64(0)), beyond)
    return code


def _equal_runs(text: np.ndarray, start: np.ndarray, length: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Indices of the pairs of runs that have the same bytes."""
    same = np.flatnonzero(length[one] == length[other])
    for depth in range(0, int(length[one].max(initial=0)), 8):
        at = np.minimum(depth, length[one[same]] - 8)
        same = same[digits(text, start[one[same]] + at) == digits(text, start[other[same]] + at)]
    return same


def repeated_runs(text: np.ndarray, start: np.ndarray, count: np.ndarray, anchor: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows also start in a smaller document.

    Returns the indices of runs that repeat as a whole, and for the rest the run and the
    offset in it of each repeated window.
    """
    none = np.zeros(0, dtype=np.int64)
    if not len(start):
        return none, none, none
    key, length = anchor_keys(text, anchor), count + WINDOW - 1
    before, behind = np.flatnonzero(anchor - start >= SIDE), np.flatnonzero(start + length - anchor >= GRAM + SIDE)
    candidates = [none]
    for side, first in ((before, anchor[before] - SIDE), (behind, anchor[behind] + GRAM)):
        beside = key[side] ^ _mixed(digits(text, first), digits(text, first + 8), digits(text, first + SIDE - 8))
        candidates.append(side[_shared(beside, doc[side])])
    runs = np.unique(np.concatenate(candidates))
    if not len(runs):
        return none, none, none
    # Copies of a passage make equal runs: all but those of the smallest document repeat.
    code = run_codes(text, start[runs], count[runs], anchor[runs])
    order = np.lexsort((doc[runs], code))
    runs, code = runs[order], code[order]
    starts = np.flatnonzero(np.concatenate([[True], np.diff(code) != 0]))
    first = np.repeat(runs[starts], np.diff(np.append(starts, len(runs))))
    whole = np.flatnonzero(doc[runs] > doc[first])
    whole = whole[_equal_runs(text, start, length, runs[whole], first[whole])]
    again, runs = runs[whole], np.delete(runs, whole)
    runs = runs[_shared(key[runs], doc[runs])]
    if not len(runs):
        return again, none, none
    owner = np.repeat(runs, count[runs])
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count[runs]) - count[runs], count[runs])
    found = _sort_suffixes(text, start[owner] + offset, doc[owner])
    return again, owner[found], offset[found]


def _stretches(
    doc: np.ndarray, at: np.ndarray, count: np.ndarray, times: np.ndarray, stride: np.ndarray, result: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first position and number of positions of each stretch that repeats.

    A run stands at ``times`` places, ``stride`` positions apart.
    """
    again, owner, offset = result
    joined = stride[again] == count[again]
    apart = again[~joined]
    again = again[joined]
    run, shift = np.concatenate([apart, owner]), np.concatenate([np.zeros(len(apart), dtype=np.int64), offset])
    size = np.concatenate([count[apart], np.ones(len(owner), dtype=np.int64)])
    turn = _places(np.zeros(len(run), dtype=np.int64), times[run])
    run, shift, size = (np.repeat(column, times[run]) for column in (run, shift, size))
    doc = np.concatenate([doc[again], doc[run]])
    first = np.concatenate([at[again], at[run] + shift + turn * stride[run]])
    size = np.concatenate([count[again] * times[again], size])
    order = np.lexsort((first, doc))
    doc, first, end = doc[order], first[order], (first + size)[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (first[1:] != end[:-1])])[: len(doc)])
    last = np.append(new[1:], len(doc))[: len(new)] - 1
    return doc[new], first[new], end[last] - first[new]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (document, position, bytes) of about ``CHUNK_BYTES``; long texts are cut with
    an overlap that leaves every window whole."""
    group, size = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = text.as_py().encode()
            for at in range(0, max(1, len(data) - WINDOW + 1), CHUNK_BYTES):
                part = data[at : at + CHUNK_BYTES + WINDOW - 1]
                if len(part) >= WINDOW:
                    group.append((doc, at, part))
                    size += len(part)
                if size >= CHUNK_BYTES:
                    yield group
                    group, size = [], 0
    if group:
        yield group


def _planes(numbers: np.ndarray, kind: str) -> bytes:
    """Numbers as bytes, all first bytes first; the many zero bytes then compress to nothing."""
    return numbers.astype(kind).view("u1").reshape(len(numbers), -1).T.tobytes()


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, dtype="u1").reshape(size, -1).T.copy().view(kind)[:, 0]


RUN_COLUMNS = "bucket int, runs int, size int, payload binary, doc long, at long, count long"


def _packed(buckets: int, parts: list[tuple[np.ndarray, ...]]) -> Iterator[dict]:
    """One compressed payload per bucket from runs: bucket, document, position, count, times, stride, anchor, text."""
    codec = pa.Codec("zstd", 6)
    bucket, doc, at, count, times, stride, anchor, text = map(np.concatenate, zip(*parts))
    length = count + WINDOW - 1
    start = np.cumsum(length) - length
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        r = order[edges[b] : edges[b + 1]]
        numbers = [_planes(np.diff(doc[r], prepend=0), "<i8"), _planes(at[r], "<i4"), _planes(count[r], "u1"), _planes(anchor[r], "u1")]
        numbers += [_planes(times[r] - 1, "<i4"), _planes(stride[r] - count[r], "u1")]
        raw = b"".join([*numbers, text[_places(start[r], length[r])].tobytes()])
        yield {"bucket": b, "runs": len(r), "size": len(raw), "payload": codec.compress(raw, asbytes=True)}


def _places(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of stretches, one stretch after the other."""
    return np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())


def _sample_runs(share: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor and hash of one run in ``share``; equal runs are all taken or all left out."""
    for group in _segments(batches):
        sizes = np.array([len(part) for _, _, part in group])
        text = np.frombuffer(b"".join(part for _, _, part in group) + bytes(PAD), dtype=np.uint8)
        start, count, anchor = runs_of(text, np.repeat(np.cumsum(sizes) - WINDOW, sizes))
        key = anchor_keys(text, anchor)
        code = _mixed(key, digits(text, start), digits(text, start + count + WINDOW - 9))
        code, at = np.unique(code, return_index=True)
        taken = (code >> np.uint64(32)) % np.uint64(share) == 0
        yield pa.RecordBatch.from_arrays([pa.array(column[taken].view(np.int64)) for column in (key[at], code)], names=["anchor", "code"])


def _crowded_anchors(named: DataFrame) -> np.ndarray:
    """Anchors with about ``CROWDED_RUNS`` different runs or more, the most crowded ones if there are too many.

    An anchor with that many is missed with a chance under one in 10,000, and costs its task
    memory then, not results.
    """
    sampled = named.mapInArrow(partial(_sample_runs, max(1, CROWDED_RUNS // SAMPLED_RUNS)), "anchor long, code long").distinct()
    counts = sampled.groupBy("anchor").count().where(F.col("count") >= min(CROWDED_RUNS, SAMPLED_RUNS) // 2)
    most = counts.orderBy(F.col("count").desc(), "anchor").limit(CROWDED_ANCHORS)
    return np.array([row["anchor"] for row in most.collect()], dtype=np.int64).view(np.uint64)


def _deal_runs(buckets: int, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs packed per bucket, and the stretches already known to repeat."""
    waiting, size = [], 0
    for group in _segments(batches):
        sizes = np.array([len(part) for _, _, part in group])
        ends = np.cumsum(sizes)
        text = np.frombuffer(b"".join(part for _, _, part in group) + bytes(PAD), dtype=np.uint8)
        start, count, anchor = runs_of(text, np.repeat(ends - WINDOW, sizes))
        first, times = _cycles(text, start, count, anchor)
        start, count, anchor = start[first], count[first], anchor[first]
        segment = np.searchsorted(ends, start, side="right")
        doc = np.array([d for d, _, _ in group])[segment]
        at = start - (ends - sizes)[segment] + np.array([a for _, a, _ in group])[segment]
        result = repeated_runs(text, start, count, anchor, doc)
        known = zip(*(column.tolist() for column in _stretches(doc, at, count, times, count, result)))
        rows = [{"bucket": d % buckets, "doc": d, "at": first, "count": n} for d, first, n in known]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=RUN_SCHEMA)
        sent = np.ones(len(start), dtype=bool)
        sent[result[0]] = False
        key = anchor_keys(text, anchor)
        alone = sent & np.isin(key, crowded)
        r, w = np.flatnonzero(sent & ~alone), np.flatnonzero(alone)
        offset = _places(np.zeros(len(w), dtype=np.int64), count[w])
        w = np.repeat(w, count[w])
        unknown = ~np.isin(w * WINDOW + offset, result[1] * WINDOW + result[2])
        w, offset = w[unknown], offset[unknown]
        run, shift = np.concatenate([r, w]), np.concatenate([np.zeros(len(r), dtype=np.int64), offset])
        if len(run):
            positions = np.concatenate([count[r], np.ones(len(w), dtype=np.int64)])
            spread = np.concatenate([key[r], _window_keys(text, start[w] + offset)])
            bucket = ((spread >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            sent_text = text[_places(start[run] + shift, positions + WINDOW - 1)]
            places = (anchor[run] - start[run] - shift).astype(np.uint8)
            waiting.append((bucket, doc[run], at[run] + shift, positions.astype(np.int32), times[run].astype(np.int32), count[run].astype(np.int32), places, sent_text))
            size += len(sent_text)
        if size >= PACK_BYTES:
            yield pa.RecordBatch.from_pylist(list(_packed(buckets, waiting)), schema=RUN_SCHEMA)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_pylist(list(_packed(buckets, waiting)), schema=RUN_SCHEMA)


RUN_SCHEMA = pa.schema([("bucket", pa.int32()), ("runs", pa.int32()), ("size", pa.int32()), ("payload", pa.binary()), ("doc", pa.int64()), ("at", pa.int64()), ("count", pa.int64())])


def _compare_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated stretches among all runs of one bucket, beside those known before."""
    known = rows.loc[rows["payload"].isna(), ["doc", "at", "count"]].astype("int64")
    rows = rows[rows["payload"].notna()]
    if not len(rows):
        return known
    columns: list[list[np.ndarray]] = [[] for _ in range(7)]
    for n, size, payload in zip(rows["runs"].astype(int), rows["size"].astype(int), rows["payload"]):
        raw = pa.decompress(payload, decompressed_size=size, codec="zstd", asbytes=True)
        edges = np.cumsum([0, 8 * n, 4 * n, n, n, 4 * n, n])
        for column, kind, a, b in zip(columns, ("<i8", "<i4", "u1", "u1", "<i4", "u1", "u1"), edges, [*edges[1:], size]):
            column.append(_from_planes(raw[a:b], kind))
        columns[0][-1] = np.cumsum(columns[0][-1])
    columns[6].append(np.zeros(PAD, dtype=np.uint8))
    doc, at, count, anchor, times, stride, text = map(np.concatenate, columns)
    at, count, times = at.astype(np.int64), count.astype(np.int64), times.astype(np.int64) + 1
    length = count + WINDOW - 1
    start = np.cumsum(length) - length
    found = _stretches(doc, at, count, times, count + stride, repeated_runs(text, start, count, start + anchor, doc))
    return pd.concat([known, pd.DataFrame(dict(zip(("doc", "at", "count"), found)))])


def _cut(data: bytes, pieces: list[dict[str, int]] | None) -> tuple[int, int, bytes]:
    """Bytes removed, number of removed stretches, and what is left."""
    if not pieces:
        return 0, 0, data
    pairs = np.array([(piece["at"], piece["count"]) for piece in pieces])
    change = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(change, pairs[:, 0], 1)
    np.add.at(change, pairs[:, 0] + pairs[:, 1] + WINDOW - 1, -1)
    removed = np.cumsum(change[:-1]) > 0
    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return int(removed.sum()), spans, np.frombuffer(data, dtype=np.uint8)[~removed].tobytes()


def _cut_documents(names: list[str], as_text: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py().encode() for text in batch.column(1)]
        cuts = [_cut(data, pieces.as_py()) for data, pieces in zip(texts, batch.column(2))]
        removed, spans, kept = zip(*cuts) if cuts else ((), (), ())
        left = pa.array([data.decode("utf-8", "ignore") for data in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
        numbers = [pa.array(column, pa.int64()) for column in (map(len, texts), removed, spans)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, left], names=names)


def _column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = (), as_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document of smaller id.

    One row per input row: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    stretches) and ``kept`` (the remaining bytes). Strings are judged on the input and never
    cross documents. Null, empty and short texts keep all their bytes; rows without an id take
    no part and stay whole. Repeated rows of one id do not remove each other (their texts must
    be equal). With ``as_text``, ``kept`` is a string, and a character that lost some of its
    bytes goes whole. ``id_col`` is a long. Of the other columns, those named in ``carry`` are appended.
    """
    row = F.struct(*[_column(name) for name in (id_col, *carry)]).alias("row")
    rows = docs.select(_column(id_col).cast("long").alias("doc"), F.coalesce(_column(text_col), F.lit("")).alias("text"), row)
    named = rows.where("doc IS NOT NULL").select("doc", "text")
    total = named.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(1, total * 4 // BUCKET_BYTES)
    dealt = named.mapInArrow(partial(_deal_runs, buckets, _crowded_anchors(named)), RUN_COLUMNS)
    pieces = dealt.groupBy("bucket").applyInPandas(_compare_bucket, "doc long, at long, count long")
    found = pieces.groupBy("doc").agg(F.collect_list(F.struct("at", "count")).alias("pieces"))
    # The runs take over twice the texts' size on disk: they go before the texts are shuffled.
    found = materialise_and_free(found, "repeated_stretches")
    joined = rows.join(found.hint("merge"), "doc", "left").select("row", "text", "pieces")
    numbers = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    schema = StructType([joined.schema["row"], *numbers, StructField("kept", StringType() if as_text else BinaryType())])
    cut = joined.mapInArrow(partial(_cut_documents, schema.fieldNames(), as_text), schema)
    kept_columns = [F.col("row").getField(name).alias(name) for name in (id_col, *carry)]
    return cut.select(kept_columns[0], *schema.fieldNames()[1:], *kept_columns[1:])
