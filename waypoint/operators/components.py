"""Connected components of a large graph by alternating star contractions.

Each pass runs a large-star step (every node sends its larger neighbours to
its smallest one) and a small-star step (the same for the smaller
neighbours), which keeps components intact and turns each into a star
around its smallest node.  The number of passes grows with the logarithm of
the longest chain, so there is no limit on it.  Both steps are a grouped
minimum, combined before the shuffle, and an equi-join that adaptive
execution may split at a hub.  Every pass is written to the shared work
folder; the folder of the pass before is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from waypoint.session import drop_stage, write_stage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    return (down.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another one.

    ``edges`` has two columns of one type, in any order and with repeats;
    NULLs and self-loops are ignored.  ``component`` is the smallest node of
    the component, which also has a row of its own.
    """
    first, second = edges.columns[:2]
    spark = edges.sparkSession
    current, path = write_stage(
        edges.select(F.col(first).alias("u"), F.col(second).alias("v"))
        .filter(F.col("u") != F.col("v")), "edges")
    before = None
    while (state := _state(current)) != before:
        before = state
        after, new_path = write_stage(_small_star(_large_star(current)), "edges")
        drop_stage(spark, path)
        current, path = after, new_path
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
