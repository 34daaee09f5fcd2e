"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph whose edges are ``links`` (``a``, ``b``, both long).

    Returns ``node`` and ``component``, the smallest node reachable, for every node that has
    a link to another one. Self links, repeated links and links with a null are ignored.

    In each round every node joins the neighbour with the best hash of that round and the
    graph shrinks to the chosen nodes, by a constant factor whatever its shape. All steps are
    aggregations and merge joins on node ids, so no table of nodes passes through the driver;
    each round ends in a stored table.
    """
    open_links = materialise(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots, turn = None, 0
    while not open_links.isEmpty():

        def place(col: str, turn: int = turn):
            return F.struct(F.xxhash64(F.lit(turn), col).alias("hash"), F.col(col).alias("node"))

        both = open_links.union(open_links.select("b", "a"))
        best = both.groupBy("a").agg(F.min(place("b")).alias("best"))
        chosen = materialise(best.select(F.col("a").alias("node"), F.least("best", place("a"))["node"].alias("root")), "roots")
        if roots is None:
            roots = chosen
        else:
            step = chosen.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(step.hint("merge"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        from_a = chosen.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        from_b = chosen.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        moved = open_links.join(from_a.hint("merge"), "a").join(from_b.hint("merge"), "b").where("root_a != root_b")
        open_links = materialise(
            moved.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links"
        )
        turn += 1
    if roots is None:
        return open_links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = roots.groupBy("root").agg(F.min("node").alias("smallest"))
    return roots.join(smallest.hint("merge"), "root").select("node", F.least("smallest", "root").alias("component"))
