"""Helpers for input frames whose columns may be missing a value or clash in name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(df: DataFrame, name: str) -> Column:
    """The column called ``name``, also when the name holds dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def picked(df: DataFrame, **names: str) -> DataFrame:
    """Only the named columns, under the operator's own names.

    ``picked(df, doc_id="id")`` returns column ``id`` as ``doc_id``; all other
    columns are left behind, so none can clash with what an operator adds.
    """
    return df.select(*[column(df, source).alias(own) for own, source in names.items()])


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
