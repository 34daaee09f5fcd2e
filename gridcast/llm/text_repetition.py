"""Quality rules for documents, the chief one on how much of a text repeats itself.

The words of a text are numbered and its suffixes sorted. Neighbours in that order share the
longest common prefixes, whose intervals are the repeated substrings; those that cannot be
extended to the left are maximal. The union of their spans and the longest of them tell how
repetitive the text is. Many texts are sorted together: numbers differ between texts, so no
prefix is shared across them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Repeats shorter than this are ordinary phrases.
REPEAT_WORDS = 5
MIN_WORDS = 10
#: Rules: words in repeats of any length, words in long repeats (both in percent), words of one repeat.
MAX_REPEATED_PERCENT = 20
LONG_REPEAT_WORDS, MAX_LONG_REPEATED_PERCENT = 20, 10
MAX_REPEAT_WORDS = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
BATCH_BYTES = 2_000_000


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes of ``ids`` in sorted order, and for 1, 2, 4, ... numbers the class of each window.

    Windows are equal where their classes are. Only suffixes still tied are sorted again.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    ranked = np.zeros(n + 1, dtype=np.int64)

    def classes(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Number each run of equal neighbouring keys by the slot of its first."""
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        return slots[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]

    slots = np.arange(n)
    ranked[order] = classes(slots, ids[order])
    ranked[n] = -1
    levels, width = [ranked.copy()], 1
    while True:
        kept = ranked[order[slots]]
        tied = np.zeros(len(slots), dtype=bool)
        tied[1:] = kept[1:] == kept[:-1]
        tied[:-1] |= tied[1:]
        slots = slots[tied]
        if not len(slots):
            return order, levels
        rows = order[slots]
        keys = ranked[rows] * (n + 1) + ranked[np.minimum(rows + width, n)] + 1
        again = np.argsort(keys, kind="stable")
        order[slots] = rows[again]
        ranked[rows[again]] = classes(slots, keys[again])
        levels.append(ranked.copy())
        width *= 2


def repeat_lengths(ids: np.ndarray) -> np.ndarray:
    """Per position the length of the longest substring starting there that occurs elsewhere too."""
    longest = np.zeros(len(ids), dtype=np.int64)
    if len(ids) < 2:
        return longest
    order, levels = suffix_order(ids)
    left, right = order[:-1], order[1:]
    common = np.zeros(len(left), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        classes = levels[level]
        common += np.where(classes[np.minimum(left + common, len(ids))] == classes[np.minimum(right + common, len(ids))], 1 << level, 0)
    # A suffix is in the intervals of both its neighbours; the deeper one is its longest repeat.
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def covered(longest: np.ndarray, shortest: int) -> np.ndarray:
    """Marks positions inside a maximal repeated substring of ``shortest`` or more."""
    maximal = longest >= shortest
    maximal[1:] &= longest[:-1] != longest[1:] + 1  # else it goes on to the left
    starts = np.flatnonzero(maximal)
    steps = np.zeros(len(longest) + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + longest[starts], -1)
    return np.cumsum(steps[:-1]) > 0


def repetition(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the words inside repeats, those inside long repeats, and the words of the longest repeat."""
    ids: list[int] = []
    for words in texts:
        known: dict[bytes, int] = {}
        base = len(ids)
        ids += [known.setdefault(word, base + len(known)) for word in words]
    text = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    longest = repeat_lengths(np.array(ids, dtype=np.int64))
    inside, inside_long = (np.bincount(text[covered(longest, n)], minlength=len(texts)) for n in (REPEAT_WORDS, LONG_REPEAT_WORDS))
    most = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(most, text, longest)
    return inside, inside_long, most


def _count_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words", "longest_repeat"]


def _measured(names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, size, texts, counts = 0, 0, [], []
        for i, value in enumerate(batch.column(1)):
            text = value.as_py()
            data = text.encode()
            size += len(data)
            texts.append(data.split())
            word_chars = len(text) - sum(map(text.count, SPACES))
            counts.append((len(texts[-1]), word_chars, sum(map(text.count, SYMBOLS)), _count_lines(text)))
            if size >= BATCH_BYTES or i == len(batch) - 1:
                columns = [*map(pa.array, zip(*counts)), *map(pa.array, repetition(texts))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *[c.cast(pa.int64()) for c in columns]], names=names)
                start, size, texts, counts = i + 1, 0, [], []


def measure_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and these counts over the whole text.

    ``n_words`` (runs without ASCII white space), ``word_chars`` (their code points), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words inside
    a passage of five or more words that the text has twice), ``n_long_repeat_words`` (the same for 20
    words) and ``longest_repeat`` (words of the longest passage that occurs twice, however short). A null text counts as empty, with zeros. Null and
    repeated ids are kept as they are, and other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("__text"))
    return rows.mapInArrow(partial(_measured, [id_col, *COLUMNS]), f"`{id_col}` {kind}, " + ", ".join(f"{c} long" for c in COLUMNS))


def judge_repetition(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short, or too many repeated words) and ``kept``.

    Kept are texts that pass the base rule, of whose words at most a tenth lie in repeats of 20
    words or more, and none of whose repeats exceeds 50 words.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    long_share = 100 * F.col("n_long_repeat_words") > MAX_LONG_REPEATED_PERCENT * F.col("n_words")
    judged = measured.withColumn("base_failed", base)
    return judged.withColumn("kept", ~(F.col("base_failed") | long_share | (F.col("longest_repeat") > MAX_REPEAT_WORDS)))
