"""Uniform shuffle of a table into shards of exact size.

A random permutation of all rows is drawn in the order a cluster can carry it out. First
the communication matrix: how many rows each source block sends to each shard, drawn from
the multivariate hypergeometric distribution that a uniform permutation implies. Then each
block permutes its rows and deals them out by those counts, and each shard permutes what
it received. Shard sizes differ by one row at most, whatever the rows hold.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Number of good items among ``draws`` taken from ``good + bad`` without replacement.

    Inverts the distribution function within 12 standard deviations of the mean, beyond
    which less than 1e-30 of it lies; populations of any size are possible.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mean = draws * good / total
    spread = math.sqrt(mean * (bad / total) * (total - draws) / max(1, total - 1))
    first = max(low, math.floor(mean - 12 * spread) - 12)
    last = min(high, math.ceil(mean + 12 * spread) + 12)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows each block (sizes ``blocks``) sends to each shard (sizes ``shards``, same total)."""
    rng = np.random.default_rng(seed)
    free, matrix = list(shards), []
    for size in blocks:
        row, open_rows, left = [], size, sum(free)
        for room in free:
            left -= room
            take = draw_hypergeometric(rng, room, left, open_rows)
            row.append(take)
            open_rows -= take
        free = [room - take for room, take in zip(free, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(df: DataFrame, key: list[str], n_shards: int = 16, seed: int = 20240229) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``key`` names columns that together tell rows apart; they and the seed decide the order,
    so a repeated task deals the same way. Repeated keys stay separate rows. A null key is a
    key like any other. An empty table gives an empty result; existing columns named
    ``shard`` or ``slot`` are replaced.

    For n rows there are about sqrt(n) blocks of sqrt(n) rows, so one count per block
    reaches the driver and the matrix that is broadcast has sqrt(n) rows.
    """
    df = df.drop("shard", "slot")
    n = df.count()
    n_blocks = max(1, math.isqrt(n))

    def draw(salt: int) -> Column:
        return F.xxhash64(F.lit(seed + salt), *key)

    rows = df.withColumn("__block", F.pmod(draw(1), F.lit(n_blocks)).cast("int"))
    sizes = {r["__block"]: r["count"] for r in rows.groupBy("__block").count().collect()}
    shards = [n // n_shards + (s < n % n_shards) for s in range(n_shards)]
    matrix = communication_matrix([sizes.get(b, 0) for b in range(n_blocks)], shards, seed)
    ends = np.cumsum(np.array(matrix, dtype=np.int64), axis=1).tolist()
    limits = (
        df.sparkSession.range(1)
        .select(F.posexplode(F.from_json(F.lit(json.dumps(ends)), "array<array<bigint>>")).alias("__block", "__ends"))
        .hint("broadcast")
    )

    place = F.row_number().over(Window.partitionBy("__block").orderBy(draw(2), *key))
    dealt = (
        rows.withColumn("__place", place)
        .join(limits, "__block")
        .withColumn("shard", F.expr("size(filter(__ends, e -> e < __place))").cast("int"))
        .withColumn("__part", F.pmod(draw(3), F.lit(max(1, n_blocks // n_shards))).cast("int"))
        .drop("__block", "__place", "__ends")
    )

    # Each shard is permuted in random parts, so no task sorts a whole shard; a part starts
    # where the parts before it end.
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "__part")
        .count()
        .select("shard", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
        .hint("broadcast")
    )
    within = F.row_number().over(Window.partitionBy("shard", "__part").orderBy(draw(4), *key)) - 1
    return (
        dealt.withColumn("__within", within)
        .join(starts, ["shard", "__part"])
        .withColumn("slot", (F.col("__start") + F.col("__within")).cast("long"))
        .select(*df.columns, "shard", "slot")
    )
