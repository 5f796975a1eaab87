"""Connected components of a graph given by its links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(node: str) -> Column:
    """Nodes compared by a hash, so that no numbering of the nodes makes the rounds many."""
    return F.struct(F.xxhash64(node), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node (longs in ``a`` and ``b``) the ``root`` of its component.

    In each round every node moves to the first of itself and its neighbours in
    hash order, and links follow; nodes without links left are done.  Their moves
    are then applied in turn.  Each round is a few joins and sums on the node, so a
    node with many links is combined before the shuffle, and a round's tables are
    checkpointed.  Repeated links, links to oneself and an empty table are fine.
    """
    live = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    moves: list[DataFrame] = []
    while not live.isEmpty():
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = (
            both.groupBy("a").agg(F.min(_order("b")).alias("near"))
            .select(F.col("a").alias("node"), F.least(_order("a"), "near")["node"].alias("root"))
            .checkpoint()
        )
        moves.append(move)
        first = move.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        second = move.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        live = (
            live.join(first, "a").join(second, "b").where("ra != rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct().checkpoint()
        )
    if not moves:
        return live.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("final"))
        roots = moves.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return roots
