"""Byte-level BPE encoding and decoding with padded numpy matrices.

Texts are split by the tokenizer's pattern and every distinct piece is encoded once per
worker. Pieces of similar length form one matrix of byte ids. In each round every row
merges its leftmost pair of minimum rank, found through a hash table of id pairs, and
closes the gap; rows with nothing left to merge drop out.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the rank files: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int64(1) << 40
#: Pieces whose ids a worker remembers; the memory is emptied when it is full.
REMEMBERED_PIECES = 1 << 18
#: Characters of text split at a time, and cells of one matrix: they bound a worker's memory.
SPLIT_CHARS, MATRIX_CELLS = 1 << 20, 1 << 19
#: Bytes beyond which a piece is merged alone, many places a round.
LONG_PIECE = 1 << 10


def load_ranks(rank_file: str) -> list[bytes]:
    """Token bytes by id, from a file of base64 tokens and ranks."""
    with open(rank_file, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class PairTable:
    """Open-addressing hash table from (left id, right id) to the merged id."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        pairs = [
            (ids[token[:k]] << 32 | ids[token[k:]], i)
            for i, token in enumerate(tokens)
            for k in range(1, len(token))
            if token[:k] in ids and token[k:] in ids
        ]
        keys = np.array([key for key, _ in pairs], dtype=np.int64)
        merged = np.array([i for _, i in pairs], dtype=np.int64)
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.merged = np.full(1 << self.bits, NO_RANK, dtype=np.int64)
        self.probes = 0
        slots = self._slots(keys)
        while len(keys):
            self.probes += 1
            free = self.keys[slots] < 0
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]
            self.keys[slots[first]], self.merged[slots[first]] = keys[first], merged[first]
            rest = np.ones(len(keys), dtype=bool)
            rest[first] = False
            keys, merged, slots = keys[rest], merged[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, ``NO_RANK`` where the pair is no token or a side is padding."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), left << 32 | right)
        slots = self._slots(keys)
        out = np.where(self.keys[slots] == keys, self.merged[slots], NO_RANK)
        open_ = np.flatnonzero((out == NO_RANK) & (self.keys[slots] >= 0) & (keys >= 0))
        for _ in range(1, self.probes):
            if not len(open_):
                break
            slots_, keys_ = (slots.flat[open_] + 1) & (len(self.keys) - 1), keys.flat[open_]
            slots.flat[open_] = slots_
            hit = self.keys[slots_] == keys_
            out.flat[open_[hit]] = self.merged[slots_[hit]]
            open_ = open_[~hit & (self.keys[slots_] >= 0)]
        return out


class ByteBpe:
    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.split = regex.compile(pattern).findall
        self.table = PairTable(tokens)
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for i, token in enumerate(tokens):
            if len(token) == 1:
                self.byte_ids[token[0]] = i
        self.known: dict[str, bytes] = {}

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Ids (little-endian unsigned 32 bit) of pieces of similar length."""
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        ids = np.full((len(pieces), width), -1, dtype=np.int64)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = np.full((len(pieces), width), NO_RANK, dtype=np.int64)
        if width > 1:
            ranks[:, :-1] = self.table.merge(ids[:, :-1], ids[:, 1:])
        done: list[bytes | None] = [None] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1)  # the leftmost of equal ranks
            best = ranks[np.arange(len(rows)), at]
            ended = best == NO_RANK
            if ended.any():
                for row, line in zip(rows[ended].tolist(), ids[ended].astype("<u4")):
                    done[row] = line[: lengths[row]].tobytes()
                keep = ~ended
                rows, at, best = rows[keep], at[keep], best[keep]
                if not len(rows):
                    break
                width = int(lengths[rows].max())
                ids, ranks = ids[keep, :width], ranks[keep, :width]
            i = np.arange(len(rows))
            # Close the gap right of the merged pair: everything behind it moves one to the left.
            behind = np.arange(width - 1) > at[:, None]
            ids[:, :-1] = np.where(behind, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(behind, ranks[:, 1:], ranks[:, :-1])
            ids[:, -1], ranks[:, -1] = -1, NO_RANK
            ids[i, at] = best
            lengths[rows] -= 1
            after = np.where(at + 1 < width, ids[i, np.minimum(at + 1, width - 1)], -1)
            ranks[i, at] = self.table.merge(best, after)
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.table.merge(ids[inner, at[inner] - 1], best[inner])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """Ids of one very long piece, merging all places of the minimum-rank pair in a round.

        That equals one merge at a time unless a merge makes a pair of lower rank still; in
        such a round only the leftmost place is merged.
        """
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)]
        while len(ids) > 1:
            ranks = self.table.merge(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_RANK:
                break
            at = np.flatnonzero(ranks == best)
            # In a run of overlapping places every second one merges, from the left.
            run_start = np.concatenate([[True], np.diff(at) > 1])
            first = np.maximum.accumulate(np.where(run_start, at, 0))
            for places in (at[(at - first) % 2 == 0], at[:1]):
                merged = ids.copy()
                merged[places] = best
                merged = np.delete(merged, places + 1)
                if len(places) == 1 or self.table.merge(merged[:-1], merged[1:]).min(initial=NO_RANK) >= best:
                    break
            ids = merged
        return ids.astype("<u4").tobytes()

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces not known yet, in matrices of rows of similar length."""
        new = sorted(((piece.encode(), piece) for piece in pieces), key=lambda p: len(p[0]))
        while new and len(new[-1][0]) > LONG_PIECE:
            data, piece = new.pop()
            self.known[piece] = self._merge_long(data)
        start = 0
        while start < len(new):
            width = len(new[start][0])
            limit = max(width + 2, width * 5 // 4)
            end = start + 1
            while end < len(new) and len(new[end][0]) <= limit and (end - start) * limit < MATRIX_CELLS:
                end += 1
            rows = new[start:end]
            self.known.update(zip((p for _, p in rows), self._merge_rows([b for b, _ in rows])))
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, special strings as plain text."""
        split = [self.split(text) for text in texts]
        fresh = set().union(*split).difference(self.known)
        if len(self.known) + len(fresh) > REMEMBERED_PIECES:
            self.known.clear()
            fresh = set().union(*split)
        self.learn(fresh)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SPLIT_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _encoded(tokens: list[bytes], pattern: str, names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bpe = ByteBpe(tokens, pattern)
    for batch in batches:
        start = 0
        for part in _slices(batch.column(1).to_pylist()):
            ids = pa.array(bpe.encode(part), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), ids], names=names)
            start += len(part)


def _decoded(tokens: list[bytes], names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    join, look_up = b"".join, tokens.__getitem__
    for batch in batches:
        texts = [None if ids is None else join(map(look_up, np.frombuffer(ids, dtype="<u4").tolist())) for ids in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], names=names)


def _round_trip(tokens: list[bytes], pattern: str, id_col: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _decoded(tokens, [id_col, "ids", "decoded"], _encoded(tokens, pattern, [id_col, "ids"], batches))


def encode_texts(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per input row: ``id_col`` and ``ids``, the token ids as little-endian unsigned
    32-bit integers.

    The whole text is encoded; a null or empty text has no ids. Null and repeated ids of
    rows are kept as they are, and other columns are ignored.
    """
    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("__text"))
    return rows.mapInArrow(partial(_encoded, tokens, pattern, [id_col, "ids"]), f"`{id_col}` {key}, ids binary")


def decode_ids(encoded: DataFrame, tokens: list[bytes], id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give null."""
    key = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(
        partial(_decoded, tokens, [id_col, "ids", "decoded"]), f"`{id_col}` {key}, ids binary, decoded binary"
    )


def encode_and_decode(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """:func:`encode_texts` and :func:`decode_ids` in one pass, which takes one worker per task."""
    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("__text"))
    return rows.mapInArrow(partial(_round_trip, tokens, pattern, id_col), f"`{id_col}` {key}, ids binary, decoded binary")
