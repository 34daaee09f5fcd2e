"""Small made-up texts: prose, odd rows, copies."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " ", "\n\t \x0b", "a", "É", "a\x00b", "  two  spaces ", "ﬁ Ａ 𐍈😀 ▁x", "don't 12345 !!! ...\r\n\r\nend", "x" * 3000, "ab " * 2000, "<s> <|endoftext|> <0x41>"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "on", "üb", "sa", "rén", "du", "vi", "pe", "th"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, ids=None):
    """Rows with an id, a text and columns whose names the operators use themselves."""
    rows = [(i, text, 7, "x") for i, text in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, shard string")


def components(n: int, links) -> list[int]:
    """Smallest index reachable from each of ``n`` nodes."""
    lowest = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest
