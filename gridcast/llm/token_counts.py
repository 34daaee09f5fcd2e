"""Token counts of whole texts under a piece vocabulary, without producing token ids.

Byte-pair merging with a heap over a linked list: all adjacent symbol pairs that form a
piece are queued by rank, the best pair is merged, and its two new neighbours are queued.
The token count is the number of initial symbols minus the number of merges; a character
outside the vocabulary counts as its UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words whose count a worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 1 << 20


def load_pieces(model_file: str) -> dict[str, float]:
    """Rank of every ordinary piece of a sentencepiece BPE model; the lowest merges first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    if model.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
        raise ValueError(f"{model_file} normalises its input, which is not supported")
    return {
        model.id_to_piece(i): -model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    }


def merged_length(word: str, ranks: dict[str, float]) -> int:
    """Number of tokens of ``word`` after merging it as far as ``ranks`` allow."""
    symbols: list[str] = list(word)
    n = len(symbols)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    queue = []
    for i in range(n - 1):
        pair = symbols[i] + symbols[i + 1]
        if pair in ranks:
            queue.append((ranks[pair], i, pair))
    heapify(queue)
    merges = 0
    while queue:
        _, i, pair = heappop(queue)
        j = right[i]
        # A pair is stale once either side has been merged into something longer or gone.
        if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != len(pair):
            continue
        merges += 1
        symbols[i], symbols[j] = pair, ""
        after = right[i] = right[j]
        if after < n:
            left[after] = i
            new = pair + symbols[after]
            if new in ranks:
                heappush(queue, (ranks[new], i, new))
        before = left[i]
        if before >= 0:
            new = symbols[before] + pair
            if new in ranks:
                heappush(queue, (ranks[new], before, new))
    unknown = sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in ranks)
    return n - merges + unknown


class _WordCounts(dict):
    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = merged_length(word, self.ranks)
        return count


class TokenCounter:
    """Counts the tokens of texts; words that no piece can join are merged separately."""

    def __init__(self, ranks: dict[str, float]):
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ranks)
        lines = not any("\n" in piece and len(piece) > 1 for piece in ranks)
        if crossing:
            pattern = r"(?s).+"
        elif lines:
            pattern = rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
        else:
            pattern = rf"{SPACE}*[^{SPACE}]+|{SPACE}+"
        self._words = re.compile(pattern).findall
        self._counts = _WordCounts(ranks)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        words = self._words(SPACE + text.replace(" ", SPACE))
        return sum(map(self._counts.__getitem__, words))


def count_tokens(docs: DataFrame, ranks: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    A null or empty text has no bytes and no tokens. Rows with a null or repeated id are
    counted like any other; columns other than the two named ones are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(ranks)
        for batch in batches:
            tokens = [counter.count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], names=[id_col, "n_bytes", "n_tokens"]
            )

    key = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        id_col, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("__text")
    )
    return rows.mapInArrow(counted, f"`{id_col}` {key}, n_bytes long, n_tokens long")
