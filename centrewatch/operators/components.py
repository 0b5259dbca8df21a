"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrewatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node reachable.

    Alternates two steps until nothing changes: each node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Every
    component ends as a star around its smallest node, after a number of
    rounds that grows with the logarithm of its size. Links stay rows of two
    numbers throughout, so a component or hub of any size is spread over
    tasks; each round is written to the shared folder.
    """
    current = materialize(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high != low").distinct(), "components")
    state = None
    while True:
        both = current.select(F.col("high").alias("u"), F.col("low").alias("v")).union(current.select("low", "high"))
        nearest = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "components")
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        large = materialize(large, "components")
        lowest = materialize(large.groupBy("high").agg(F.min("low").alias("m")), "components")
        small = (large.join(lowest, "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
                 .union(lowest.select("high", "m"))).distinct()
        current = materialize(small, "components")
        last, state = state, current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == last:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                current.select("low", "low").distinct())
