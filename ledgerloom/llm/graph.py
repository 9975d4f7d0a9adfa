"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import stored


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``, the component being its
    smallest node.  NULL ends and self-loops are ignored.

    Alternates two star steps until nothing changes: first every node links
    its larger neighbours to its smallest one, then its smaller neighbours.
    The edge list never grows, a hub is reduced by a partial ``min``, and each
    round is stored, so a lost executor costs at most one round.
    """
    pairs = edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct()
    state, before = stored(pairs, "edges"), None
    while True:
        both = state.union(state.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        least = least.select(F.col("u").alias("k"), F.least("u", "m").alias("m"))
        large = both.join(least, F.col("u") == F.col("k")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "k")
        small = large.join(least, F.col("u") == F.col("k")).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        state = stored(small.union(least.select("k", "m")).distinct(), "edges")
        after = state.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1000003)).first()
        if after == before:
            roots = state.select(F.col("v").alias("node")).distinct()
            return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", "node"))
        before = after
