"""Operators that show what a table holds: samples, frequent values, dependences, frontiers.

Each combines rows within the tasks first, so that what is shuffled depends on the number of
groups and distinct rows, not on how many rows the largest group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts into which a group's rows are dealt for the first round of comparisons.
FRONTIER_PARTS = 64


def sample_per_group(df: DataFrame, by: str, size: int, seed: int = 0, copies: str | None = None) -> DataFrame:
    """``size`` random rows for each value of ``by``, or all rows of a smaller group.

    Every row gets a hash of its content, of ``seed`` and, among equal rows, of its number;
    the lowest hashes are drawn. The sample thus depends on the rows and the seed
    alone, not on their order or on how often a task runs. If equal rows are counted already,
    ``copies`` is the column with their number, which is not part of the result.
    """
    columns = [name for name in df.columns if name != copies]
    if copies is None:
        copies = "__copies"
        df = df.groupBy(*columns).agg(F.count("*").alias(copies))
    numbered = df.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("__copy"))
    drawn = numbered.withColumn("__hash", F.xxhash64(F.lit(seed), *columns, "__copy"))
    place = F.row_number().over(Window.partitionBy(by).orderBy("__hash", *columns, "__copy"))
    return drawn.withColumn("__place", place).where(F.col("__place") <= size).select(*columns)


def frequent_values(df: DataFrame, one_in: int = 100) -> DataFrame:
    """``attribute``, ``value`` and ``record_count`` of every value that one in ``one_in`` rows has in a text column.

    A first pass keeps a bounded number of counters per column, which miss no frequent
    value; a second one counts the values found exactly. NULLs are no values.
    """
    # The counters are off by 3.5 rows in as many as there are counters, at most: far less than a frequent value has.
    tracked = min(1_000_000, 200 * one_in)
    kept = [F.call_function("approx_top_k", name, F.lit(2 * one_in), F.lit(tracked)) for name in df.columns]
    total, *found = df.agg(F.count("*"), *kept).first()
    candidates = {
        name: [row["item"] for row in items or [] if row["item"] is not None]
        for name, items in zip(df.columns, found, strict=True)
    }
    values = [
        F.when(F.col(name).isin(candidates[name]), F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")))
        for name in df.columns
    ]
    counted = (
        df.select(F.explode(F.array_compact(F.array(*values))).alias("found"))
        .groupBy("found.attribute", "found.value")
        .agg(F.count("*").alias("record_count"))
    )
    return counted.where(F.col("record_count") * one_in >= total)


def attribute_dependence(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """How many rows each set of attributes explains of each other attribute.

    ``explained_count`` adds up, over the groups of rows equal in ``determinants``, the rows with
    the group's most common value of ``dependent``. ``determines`` tells whether
    these are all rows. NULL is a value that equals itself.
    """
    # Combinations of values are counted once; every set's groups are sums of these counts.
    values = [F.col(name).alias(f"v{i}") for i, name in enumerate(attributes)]
    names = [f"v{i}" for i in range(len(attributes))]
    combined = df.select(*values).groupBy(*names).agg(F.count("*").alias("rows"))
    counts = combined.cube(*names).agg(F.sum("rows").alias("rows"), F.grouping_id().alias("without"))

    # Every group of a set explains one row of an attribute outside it, and as many more as the most
    # common value has beyond one. Only values of several rows are brought together to be compared.
    # ``without`` and ``dependent`` have one bit for each attribute, the highest for the first.
    bits = {name: 1 << (len(names) - 1 - i) for i, name in enumerate(names)}
    each = counts.select("*", F.explode(F.array(*[F.lit(bit).cast("long") for bit in bits.values()])).alias("dependent"))
    compared = F.col("without").bitwiseAND(F.col("dependent")) == 0
    groups = (
        each.where(~compared | (F.col("rows") > 1))
        .select(
            "dependent",
            F.col("without").bitwiseOR(F.col("dependent")).alias("without"),
            compared.alias("compared"),
            *[F.when(compared & (F.col("dependent") != bit), F.col(name)).alias(name) for name, bit in bits.items()],
            "rows",
        )
        .groupBy("dependent", "without", "compared", *names)
        .agg(F.max("rows").alias("most"), F.count("*").alias("groups"), F.sum("rows").alias("all"))
    )
    explained = groups.groupBy("dependent", "without").agg(
        F.sum(F.when(F.col("compared"), F.col("most") - 1).otherwise(F.col("groups"))).alias("explained_count"),
        F.sum(F.when(~F.col("compared"), F.col("all"))).alias("total"),
    )
    labels = list(zip(attributes, bits.values(), strict=True))
    determinants = [F.when(F.col("without").bitwiseAND(bit) == 0, F.lit(name)) for name, bit in labels]
    return explained.select(
        F.coalesce(*[F.when(F.col("dependent") == bit, F.lit(name)) for name, bit in labels]).alias("dependent"),
        F.concat_ws(",", *determinants).alias("determinants"),
        "explained_count",
        (F.col("explained_count") == F.col("total")).alias("determines"),
    )


def _unbeaten(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Rows of distinct ``first`` per group with a higher ``second`` than all rows of higher ``first``."""
    higher = Window.partitionBy(*groups).orderBy(F.desc("first")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = df.withColumn("ahead", F.max("second").over(higher))
    return ahead.where("ahead is null or second > ahead").drop("ahead")


def frontier(df: DataFrame, by: str, first: str, second: str) -> DataFrame:
    """The rows that no row of the same ``by`` beats in ``first`` and ``second``.

    A row is beaten by one that is at least as high in both and higher in one; rows equal in both stay
    together. Rows with a NULL in either take no part; NULLs of ``by`` form one group.
    """
    present = df.where(F.col(first).isNotNull() & F.col(second).isNotNull())
    highest = present.groupBy(F.col(by).alias("of"), F.col(first).alias("first")).agg(F.max(second).alias("second"))
    parts = highest.withColumn("part", F.pmod(F.xxhash64("first"), F.lit(FRONTIER_PARTS)))
    best = _unbeaten(_unbeaten(parts, ["of", "part"]), ["of"])
    same = F.col(by).eqNullSafe(F.col("of")) & (F.col(first) == F.col("first")) & (F.col(second) == F.col("second"))
    return present.join(best.drop("part"), same, "left_semi")
