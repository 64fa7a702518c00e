"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehist.llm.storage import stored


def _centre(edges: DataFrame, start: str, end: str) -> DataFrame:
    """Each edge with the least node that its start is tied to, the start itself included."""
    least = edges.groupBy(F.col(start).alias("hub")).agg(F.min(end).alias("least"))
    return edges.join(least.select("hub", F.least("hub", "least").alias("least")), F.col(start) == F.col("hub"))


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its least reachable node) for every node of ``edges(a, b)``.

    Each step only joins edges with one minimum per node, so a node with very
    many neighbours needs no group of its own.  Nulls and loops are left out.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _centre(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _centre(large, "a", "b")
        small = small.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a <> b").distinct(), "edges")
