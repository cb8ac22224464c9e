"""Exact percentiles per group, with no group's values in one task.

Equal values of a group are counted first. The counts are sorted over all tasks by
group and value, so that a large group lies in several neighbouring partitions; how many
rows each partition holds of each group tells where a percentile must be, and only there
are values counted up one by one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordframe.session import ensure_checkpoint_dir


def group_quantiles(df: DataFrame, by: str, measure: str, percents: Mapping[str, int]) -> DataFrame:
    """One row per value of ``by``, with a column for each named percentile of ``measure``.

    The p-th percentile (p from 1 to 100) is the smallest value that at least p per cent of the group's
    values do not exceed, so it always occurs. NULL measures are skipped, and a group
    without others has NULL percentiles; NULL keys form one group; NaN is the largest value.
    """
    if not all(1 <= p <= 100 for p in percents.values()):
        raise ValueError("percentiles go from 1 to 100")
    ensure_checkpoint_dir(df.sparkSession)
    counted = df.groupBy(F.col(by).alias("of"), F.col(measure).alias("value")).agg(F.count(measure).alias("times"))
    values = (
        counted.checkpoint().repartitionByRange("of", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    )
    parts = Window.partitionBy("of")
    earlier = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = (
        values.groupBy("of", "part")
        .agg(F.sum("times").alias("held"))
        .select(
            "of", "part", "held",
            F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"), F.sum("held").over(parts).alias("total"),
        )
    )
    # How many of the partition's rows lead up to each percentile that it holds.
    ranks = {name: F.expr(f"(total * {percent} + 99) div 100") - F.col("before") for name, percent in percents.items()}
    wanted = held.select(
        F.col("of").alias("in"), F.col("part").alias("at"),
        *[F.when((rank > 0) & (rank <= F.col("held")), rank).alias(f"rank_{name}") for name, rank in ranks.items()],
    )
    some = F.coalesce(*[F.col(f"rank_{name}") for name in percents]).isNotNull()
    up_to = Window.partitionBy("of", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    here = values.join(wanted.where(some), F.col("of").eqNullSafe(F.col("in")) & (F.col("part") == F.col("at")))
    reached = here.withColumn("reached", F.sum("times").over(up_to))
    found = reached.groupBy("of").agg(
        *[F.min(F.when(F.col("reached") >= F.col(f"rank_{name}"), F.col("value"))).alias(name) for name in percents]
    )
    empty = values.groupBy("of").agg(F.sum("times").alias("times")).where("times = 0").select("of")
    return found.unionByName(empty, allowMissingColumns=True).withColumnRenamed("of", by)
