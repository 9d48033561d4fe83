"""Connected components of a graph too large for one machine.

Alternating star contraction: every node hands its larger neighbours to the
smallest node it knows ("large star"), then its smaller neighbours ("small
star").  The edges converge to one star per component whose centre is the
component's smallest node, after a number of rounds that grows with the
logarithm of the graph.  Each round is two partial aggregations and two
joins, so a node with very many neighbours never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import RunTables
from starmart.operators.skew import shuffled


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    centre = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(shuffled(centre), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    centre = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(shuffled(centre), "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(centre.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, tables: RunTables) -> DataFrame:
    """``(node, component)`` for every node of ``edges (u, v)`` but component centres.

    ``component`` is the smallest node reachable.  Nodes may have any type
    that Spark can order.  A centre, like a node without edges, has no row: its
    component is itself.  An edge from a node to itself is ignored.
    """
    now = tables.keep(edges.where(F.col("u") != F.col("v")).select("u", "v"), "edges")
    seen = None
    while True:
        after = tables.keep(_small_star(_large_star(now)), "stars")
        mark = after.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        tables.drop(now)
        if mark == seen:
            return after.select(F.col("u").alias("node"), F.col("v").alias("component"))
        now, seen = after, mark
