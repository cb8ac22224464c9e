"""Relational operators: projection, equality selection, grouped totals and means,
and ordering by a key compared as text.

Projection and selection are narrow and push down into Parquet scans. The
grouped aggregates are algebraic, so Spark combines them map-side and ships
one partial (sum, count) per group and task: a group holding a third of all
rows costs no more in the shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordframe.functions.fields import as_column


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep ``columns`` in the order given; an attribute may appear twice.

    Duplicate rows stay, so the row count never changes.
    """
    if not columns:
        raise ValueError("project needs at least one column")
    return df.select(*[as_column(c) for c in columns])


def select_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly; NULL never matches.

    On a text column the value must be text, so that ``'039'`` is not found
    equal to ``39``; it is compared case-sensitively and without trimming.
    """
    field = df.schema[column].dataType
    if isinstance(field, T.StringType) and not isinstance(value, str):
        raise TypeError(f"column {column!r} is text; compare it with a str, not {value!r}")
    return df.where(F.col(column) == F.lit(value))


def group_avg(df: DataFrame, by: str, measure: str, alias: str | None = None) -> DataFrame:
    """Arithmetic mean of ``measure`` per value of ``by`` (NULL measures skipped).

    NULL keys form one group; a group whose measures are all NULL has a NULL
    mean; NaN propagates. The mean is a double sum over a 64-bit count.
    """
    return df.groupBy(by).agg(F.avg(measure).alias(alias or f"avg_{measure}"))


def group_sum(df: DataFrame, by: str, measure: str, alias: str | None = None) -> DataFrame:
    """Sum of ``measure`` per value of ``by``; NULL when all measures of a group are NULL."""
    return df.groupBy(by).agg(F.sum(measure).alias(alias or f"sum_{measure}"))


def sort_by_text_key(df: DataFrame, key: str = "key", tiebreak: Column | None = None) -> DataFrame:
    """Order rows by ``key`` compared as text, byte by byte (``'100' < '20' < '9'``).

    Spark range-partitions the rows, so the output is a set of sorted
    partitions in key order and no single task holds the whole result. Rows
    with equal keys are further ordered by ``tiebreak``, by default a hash of
    the whole row. The tiebreak lets the range partitioner cut a hot key across
    several partitions instead of sending all of its rows to one task. It must
    depend on the row's content alone: a task that is run again then sends
    every row where the first attempt did, in whatever order its input arrives.
    """
    if tiebreak is None:
        tiebreak = F.xxhash64(*[F.col(f"`{name}`") for name in df.columns])
    return df.orderBy(F.col(key).cast("string"), tiebreak)
