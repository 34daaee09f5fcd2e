"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints at most two bits apart are linked. Each fingerprint is cut into two segments and
indexed under both. Of two linked ones, at least one segment differs in one bit at most, so
each fingerprint looks up the Hamming ball of radius one of either segment, and complete
distances are verified on what the index holds there. Segments that very many fingerprints
share, as in a large group of near copies, are indexed together with the other segment
instead, which keeps every entry small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridcast.llm.components import connected_components
from gridcast.llm.tables import materialise

MAX_BITS = 2
HASH_SEED = 42
HASH_BLOCK = 1 << 16
#: Fingerprints that may share a segment before it is indexed together with the other one.
CROWDED = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; zero where there is no word.

    Words are runs without ASCII white space, in ASCII lower case. Every shingle votes with
    the bits of its hash, repeats included; a bit is set if over half of the votes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    votes = np.zeros(64, dtype=np.int64)
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    for start in range(0, n, HASH_BLOCK):
        block = np.fromiter(hashes, dtype="<u8", count=min(HASH_BLOCK, n - start))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int, names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=names)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (long) of every row; null and empty texts have fingerprint zero."""
    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        partial(_fingerprints, shingle_words, [id_col, "fingerprint"]), f"`{id_col}` {key}, fingerprint long"
    )


SEGMENT_BITS = 32


def _segment(number: int) -> Column:
    """Segment 0 (low bits) or 1 (high bits) of the fingerprint."""
    return F.shiftrightunsigned("fingerprint", number * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most two bits apart.

    ``distinct`` has one row per ``fingerprint`` with a ``node`` id.
    """
    segments = F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), _segment(i).alias("value")) for i in (0, 1)])).alias("s")
    index = distinct.select("node", "fingerprint", segments).select("node", "fingerprint", "s.*")
    crowded = materialise(index.groupBy("segment", "value").count().where(F.col("count") > CROWDED).select("segment", "value"), "crowded_segments")
    changes = F.explode(F.array(F.lit(0).cast("long"), *[F.lit(1 << bit) for bit in range(SEGMENT_BITS)])).alias("change")
    ball = index.select("node", "fingerprint", "segment", "value", changes).withColumn("value", F.col("value").bitwiseXOR(F.col("change")))
    held = index.join(crowded, ["segment", "value"], "left_anti").select("segment", "value", F.col("node").alias("a"), F.col("fingerprint").alias("other"))
    # The index has as many rows as there are texts: merged, it never passes through the driver.
    found = ball.join(held.hint("merge"), ["segment", "value"]).where(_distance("fingerprint", "other") <= MAX_BITS).select("a", F.col("node").alias("b"))
    if crowded.isEmpty():
        return found
    # The entry of a crowded segment's neighbourhood: those that look it up or are held in it.
    near = ball.join(crowded, ["segment", "value"], "left_semi").select("node", "fingerprint").distinct()
    return found.unionByName(chained_fingerprints(near))


def chained_fingerprints(distinct: DataFrame) -> DataFrame:
    """The same links through entries that hold a segment's ball and the other segment as it stands.

    Such an entry has 65 fingerprints at most, all of them linked, so a chain through it replaces
    their pairs.
    """
    changes = [F.lit(0)] + [F.lit((1 << bit) - (1 << 64 if bit == 63 else 0)) for bit in range(64)]
    ball = F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(change) for change in changes]))
    entry = Window.partitionBy("entry").orderBy("fingerprint")
    chained = distinct.select("node", "fingerprint", ball.alias("entry")).select(
        "node", "fingerprint", F.lag("node").over(entry).alias("a"), F.lag("fingerprint").over(entry).alias("other")
    )
    return chained.where(_distance("fingerprint", "other") <= MAX_BITS).select("a", F.col("node").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable through fingerprints at most two bits apart,
    the row's own included. Texts without words share fingerprint zero and are linked like any
    others. Rows without an id get the component of their fingerprint, null if no row there
    has an id. Repeated ids are allowed; other columns are ignored.
    """
    prints = materialise(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")), "fingerprint_nodes")
    found = connected_components(linked_fingerprints(distinct.where("node IS NOT NULL")))
    groups = distinct.join(found.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups.hint("merge"), "fingerprint").select(id_col, "fingerprint", "component_id")
