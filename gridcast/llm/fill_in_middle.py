"""Fill-in-the-middle rearrangement of documents, cut by a learned rank index.

A text is a row of units: a word of ASCII letters, or any other single character. Two cuts
at unit boundaries make a prefix, a middle and a suffix, which are put in another order
behind marks, so that a model learns to fill gaps. The offset of a boundary is looked up by
its rank: line segments fitted to all boundary offsets predict it, and the stored miss of
that rank corrects the prediction exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = "<P>", "<S>", "<M>"

#: Largest distance of an offset from its segment's line; misses then fit in one byte.
MAX_ERROR = 126
FIT_RANKS = 4096
BATCH_CHARS = 4_000_000


def boundary_offsets(text: str) -> np.ndarray:
    """Offsets (code points) of all unit boundaries of ``text``, its start and end included."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    folded = points | 32
    letter = (folded >= 97) & (folded <= 122)
    starts = np.ones(len(points) + 1, dtype=bool)
    starts[1:-1] = ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


class RankIndex:
    """Gives the offset at any rank of a rising sequence from few lines and one byte a rank."""

    def __init__(self, offsets: np.ndarray):
        self.first: list[int] = []
        self.base: list[int] = []
        self.slope: list[float] = []
        self.misses = np.empty(len(offsets), dtype=np.int8)
        start = 0
        while start < len(offsets):
            start = self._add_segment(offsets, start)

    def _add_segment(self, offsets: np.ndarray, start: int) -> int:
        """Fit the longest line from ``start`` that stays within the error; returns the next start."""
        base, end, low, high = int(offsets[start]), start + 1, -np.inf, np.inf
        while end < len(offsets):
            rise = offsets[end : end + FIT_RANKS] - base
            run = np.arange(end - start, end - start + len(rise))
            # Slopes that keep all offsets so far within the error narrow to nothing where the line must end.
            lows = np.maximum(low, np.maximum.accumulate((rise - MAX_ERROR) / run))
            highs = np.minimum(high, np.minimum.accumulate((rise + MAX_ERROR) / run))
            fits = int(np.argmax(lows > highs)) if lows[-1] > highs[-1] else len(rise)
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end += fits
            if fits < len(rise):
                break
        slope = float((low + high) / 2) if end > start + 1 else 0.0
        predicted = base + np.rint(slope * np.arange(end - start)).astype(np.int64)
        self.misses[start:end] = offsets[start:end] - predicted
        self.first.append(start)
        self.base.append(base)
        self.slope.append(slope)
        return end

    def __getitem__(self, rank: int) -> int:
        segment = int(np.searchsorted(self.first, rank, side="right")) - 1
        predicted = self.base[segment] + int(np.rint(self.slope[segment] * (rank - self.first[segment])))
        return predicted + int(self.misses[rank])


def rearrange(text: str, key: str, plain_percent: int, spm_percent: int) -> tuple[str, int, str, int | None, int | None]:
    """``(output, units, form, prefix_chars, middle_chars)`` of one text; ``key`` decides all choices."""
    offsets = boundary_offsets(text)
    n = len(offsets) - 1
    digest = sha256(key.encode()).hexdigest()
    first, second, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    marked = any(mark in text for mark in (PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK))
    if not text or marked or plain % 100 >= 100 - plain_percent:
        return text, n, "plain", None, None
    index = RankIndex(offsets)
    start, end = (index[rank] for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < spm_percent:
        output, form = "".join((SUFFIX_MARK, suffix, PREFIX_MARK, prefix, MIDDLE_MARK, middle)), "spm"
    else:
        output, form = "".join((PREFIX_MARK, prefix, SUFFIX_MARK, suffix, MIDDLE_MARK, middle)), "psm"
    return output, n, form, start, end - start


def _rearranged(seed: int, plain_percent: int, spm_percent: int, names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    for batch in batches:
        start, chars, rows = 0, 0, []
        for i, (key, text) in enumerate(zip(batch.column(1), batch.column(2))):
            rows.append(rearrange(text.as_py(), f"{seed}:{key.as_py()}", plain_percent, spm_percent))
            chars += len(rows[-1][0])
            if chars >= BATCH_CHARS or i == len(batch) - 1:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(rows)), *columns], names=names)
                start, chars, rows = i + 1, 0, []


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, ``output``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: the
    text as it stands. Plain are ``plain_percent`` of the texts, empty and null ones (output empty),
    and those that hold a mark themselves. ``n`` counts units; the lengths are in code points and null
    for plain texts. Cuts and forms depend on ``seed`` and the id alone, so equal texts under
    different ids are cut apart and repeated ids are cut alike; rows without an id count as id ``""``.
    Other columns are ignored. :func:`restored_text` turns the output back.
    """
    rows = docs.select(
        F.col(id_col), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("__key"), F.coalesce(text_col, F.lit("")).alias("__text")
    )
    columns = [id_col, "output", "n", "form", "prefix_chars", "middle_chars"]
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        partial(_rearranged, seed, plain_percent, spm_percent, columns),
        f"`{id_col}` {kind}, output string, n long, form string, prefix_chars long, middle_chars long",
    )


def restored_text(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The exact text that :func:`fill_in_middle` rearranged, from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def parts(second_mark: str) -> tuple[Column, Column, Column]:
        body = F.substring(output, F.lit(len(PREFIX_MARK) + 1), F.length(output))
        first = F.substring_index(body, second_mark, 1)
        rest = F.substring(body, F.length(first) + len(second_mark) + 1, F.length(body))
        second = F.substring_index(rest, MIDDLE_MARK, 1)
        return first, second, F.substring(rest, F.length(second) + len(MIDDLE_MARK) + 1, F.length(rest))

    prefix, suffix, middle = parts(SUFFIX_MARK)
    late_suffix, late_prefix, late_middle = parts(PREFIX_MARK)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, late_middle, late_suffix))
        .otherwise(output)
    )
