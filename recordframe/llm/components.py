"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordframe.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has a link.

    ``links`` has columns ``a`` and ``b``. Each round connects every node's
    larger neighbours, and then its smaller ones, to the least node around it,
    until only stars are left; long chains shrink by halves. A round shuffles
    the remaining links twice, and never makes more of them; no group of links is ever collected.
    What a round needs first, the least node around each, also tells whether it is needed at all.
    """
    ensure_checkpoint_dir(links.sparkSession)
    # Each link leads from the larger node ``a`` to the smaller node ``b``.
    downwards = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges = downwards.distinct().checkpoint()
    both_ways = F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in ("ab", "ba")])
    while True:
        around = edges.select(F.inline(both_ways)).groupBy("u").agg(F.min("v").alias("least"), F.max("v").alias("most"))
        around = around.checkpoint()
        # In a star, a node with a smaller neighbour has no other one.
        if not around.where("least < u and least < most").take(1):
            return around.select(F.col("u").alias("node"), F.least("u", "least").alias("component"))
        least = around.select(F.col("u").alias("b"), F.least("u", "least").alias("least"))
        large = edges.join(least, "b").select("a", F.col("least").alias("b")).repartition("a").distinct()
        small = large.withColumn("least", F.min("b").over(Window.partitionBy("a")))
        moved = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        edges = small.select(moved.alias("a"), F.col("least").alias("b")).checkpoint()
