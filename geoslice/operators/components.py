"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslice.operators.common import cut_lineage, free_unused
from geoslice.session import checkpoint_dir


def _nearest(both: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or the node itself when that is smaller."""
    return both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map every node of ``edges`` to the smallest node it can reach.

    ``left`` and ``right`` hold nodes of one orderable type.  Each round hangs
    larger neighbours, then smaller ones, on the smallest node in sight (the
    large-star and small-star steps), so long chains shrink by a constant factor
    and the rounds grow with the logarithm of the chain, not with its length.
    Edges with a null end are ignored; a self edge makes a component of one.
    Lineage is cut each round in the shared checkpoint folder.

    Returns ``node, component``, one row per node.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = cut_lineage(edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null"))
    current = cut_lineage(pairs.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if state == seen or not state["n"]:
            break
        seen = state
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.where("v > u").join(_nearest(both), "u") \
            .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        small_min = _nearest(large)
        small = large.join(small_min, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(small_min.select("u", F.col("m").alias("v")))
        current = cut_lineage(small.where("u <> v").distinct())
    free_unused(edges.sparkSession)
    ends = pairs.select(F.col("u").alias("node")).unionByName(pairs.select(F.col("v").alias("node"))).distinct()
    return ends.join(current.withColumnRenamed("u", "node"), "node", "left") \
        .select("node", F.coalesce("v", "node").alias("component"))
