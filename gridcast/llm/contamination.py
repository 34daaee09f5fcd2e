"""Documents that hold benchmark items, also in edited form.

Each benchmark item gives its rarest word n-grams as seeds, rare by the number of documents
that hold them. Seeds join documents to items, and Smith-Waterman alignment of the item with
the words around its seeds scores the copy.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a seed. Shorter than a common shingle, so that a copy with one word in five changed
#: still has whole seeds.
SEED_WORDS = 3
SIMILARITY = 0.8
#: Benchmark text held by every task at a time; a larger benchmark takes several passes.
BLOCK_CHARACTERS = 8_000_000
#: Cost of a word that only one side has; a replaced word costs what it fails to gain.
SKIP = 0.5

words_of = re.compile(r"\w+").findall


class Items:
    """Benchmark items as word numbers, with an index of their n-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [words_of(text.lower()) for _, text in items]
        self.ids = [item_id for item_id, _ in items]
        self.numbers: dict[str, int] = {}
        self.words = [np.array([self.numbers.setdefault(word, len(self.numbers) + 1) for word in text], dtype=np.int64) for text in texts]
        places = [(code, i, at) for i, words in enumerate(self.words) for at, code in enumerate(self.codes(words)[1].tolist())]
        places.sort()
        self.grams = np.unique(np.array([code for code, _, _ in places], dtype=np.int64))
        self.item = np.array([i for _, i, _ in places], dtype=np.int64)
        self.at = np.array([at for _, _, at in places], dtype=np.int64)
        self.first = np.searchsorted([code for code, _, _ in places], np.append(self.grams, np.iinfo(np.int64).max))

    def codes(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of n-grams whose words all occur in the benchmark, and their codes."""
        size = SEED_WORDS if len(words) >= SEED_WORDS else max(1, len(words))
        n = max(0, len(words) - size + 1)
        code, known = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
        for k in range(size):
            code = code * (1 << 20) + words[k : k + n]
            known &= words[k : k + n] > 0
        at = np.flatnonzero(known)
        return at, code[at]

    def read(self, text: str) -> np.ndarray:
        words = words_of(text.lower())
        numbers = self.numbers.get
        return np.array([numbers(word, 0) for word in words], dtype=np.int64)

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` of benchmark n-grams, and the n-grams' numbers."""
        at, codes = self.codes(words)
        if not len(self.grams) or not len(at):
            return at[:0], at[:0]
        gram = np.minimum(np.searchsorted(self.grams, codes), len(self.grams) - 1)
        found = self.grams[gram] == codes
        return at[found], gram[found]

    def seeds(self, documents: np.ndarray, similarity: float) -> np.ndarray:
        """For each n-gram place whether it is a seed, given the number of documents per n-gram.

        An item keeps its rarest n-grams, one more than the edits of the least similar copy can
        break, so every copy that is similar enough has a seed left.
        """
        rarity = documents[np.repeat(np.arange(len(self.grams)), np.diff(self.first))]
        keep = np.zeros(len(self.item), dtype=bool)
        order = np.lexsort((self.at, rarity, self.item))
        starts = np.searchsorted(self.item[order], np.arange(len(self.words) + 1))
        for i, words in enumerate(self.words):
            broken = math.ceil((1 - similarity) * len(words) + 1e-9) * SEED_WORDS
            keep[order[starts[i] : min(starts[i + 1], starts[i] + broken + 1)]] = True
        return keep


def alignment(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best Smith-Waterman score of ``item`` in ``text`` and the text place where it ends.

    An equal word gains 1, a replaced word 0, a word on one side only costs ``SKIP``.
    """
    columns = np.arange(len(text) + 1) * SKIP
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        step = np.zeros(len(text) + 1)
        step[1:] = np.maximum(row[:-1] + (text == word), row[1:] - SKIP)
        np.maximum(step, 0, out=step)
        row = np.maximum.accumulate(step + columns) - columns
        place = int(row.argmax())
        if row[place] > best:
            best, end = float(row[place]), place
    return best, end


def _count_grams(items: Items, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents = np.zeros(len(items.grams), dtype=np.int64)
    for batch in batches:
        for text in batch.column(1):
            documents[np.unique(items.hits(items.read(text.as_py() or ""))[1])] += 1
    seen = np.flatnonzero(documents)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(documents[seen])], names=["gram", "documents"])


def _matches(items: Items, words: np.ndarray, seeds: np.ndarray, similarity: float) -> Iterator[tuple[int, float, int]]:
    """Items found in one document: item, similarity and the place of the last aligned word."""
    at, gram = items.hits(words)
    sizes = items.first[gram + 1] - items.first[gram]
    entry = np.repeat(items.first[gram] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    start = np.repeat(at, sizes) - items.at[entry]
    start, item = start[seeds[entry]], items.item[entry[seeds[entry]]]
    order = np.lexsort((start, item))
    start, item = start[order], item[order]
    length = np.array([len(w) for w in items.words])
    # Seeds of one item that lie close together belong to one place of the document.
    new = np.flatnonzero(np.concatenate([[True], (np.diff(item) != 0) | (np.diff(start) > length[item[1:]])])) if len(item) else []
    best: dict[int, tuple[float, int]] = {}
    for a, b in zip(new, [*new[1:], len(item)]):
        i, slack = int(item[a]), length[item[a]] // 2 + 1
        low = max(0, int(start[a]) - slack)
        score, end = alignment(items.words[i], words[low : int(start[b - 1]) + length[i] + slack])
        if score >= similarity * length[i] and score / length[i] > best.get(i, (0.0, 0))[0]:
            best[i] = (score / length[i], low + end - 1)
    for i, (score, end) in best.items():
        yield i, score, end


def _find(items: Items, seeds: np.ndarray, similarity: float, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [
            (doc, items.ids[i], score, end)
            for doc, text in zip(frame.iloc[:, 0], frame.iloc[:, 1])
            for i, score, end in _matches(items, items.read(text or ""), seeds, similarity)
        ]
        yield pd.DataFrame(rows, columns=["doc", "item", "similarity", "last_word"])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.orderBy("item", "text").toLocalIterator():
        block.append((row["item"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, whole or edited.

    Columns: ``id_col``, ``item_col`` (both long), ``similarity`` (alignment score as a share of
    the item's words, ``similarity`` or more) and ``last_word`` (place of the copy's last word).
    Case and punctuation do not count. Documents and items that are null, empty, without an id
    or without words match nothing; repeated documents and items each give their own rows.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    usable = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    found = spark.createDataFrame([], "doc long, item long, similarity double, last_word long")
    for block in _blocks(usable):
        items = Items(block)
        documents = np.zeros(len(items.grams), dtype=np.int64)
        counted = texts.mapInArrow(partial(_count_grams, items), "gram long, documents long").groupBy("gram").agg(F.sum("documents").alias("n"))
        for row in counted.collect():
            documents[row["gram"]] = row["n"]
        seeds = items.seeds(documents, similarity)
        found = found.union(texts.mapInPandas(partial(_find, items, seeds, similarity), found.schema))
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "similarity", "last_word")
