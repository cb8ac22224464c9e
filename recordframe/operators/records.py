"""Operators between delimited rows and named columns.

They take and return DataFrames, so any source works: text lines, sequence-file
records or a Parquet table. Each is a single ``select`` or ``where`` that Spark
fuses with its neighbours into one code-generated stage; none shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordframe.functions.fields import (
    CENSUS_LAYOUT,
    TRIMMED,
    as_column,
    field_position,
    required_field,
    strict_double,
    text_of,
    with_trimmed,
)


def decode_records(
    df: DataFrame,
    column: str = "value",
    layout: Sequence[str] = CENSUS_LAYOUT,
    keep_text: bool = False,
) -> DataFrame:
    """Split the delimited text in ``column`` into one string column per name.

    Field ``i`` binds to ``layout[i]``; later fields are ignored. Splitting is
    not CSV parsing: quotes are data and spaces are kept. A row with fewer
    fields than ``layout`` fails the query. The other input columns (such as
    the record key) are kept in front; the text column itself is dropped
    unless ``keep_text``.
    """
    text, trimmed = F.col(column), F.col(TRIMMED)
    others = [F.col(c) for c in df.columns if keep_text or c != column]
    decoded = [
        required_field(text, trimmed, i + 1, name).alias(name) for i, name in enumerate(layout)
    ]
    return with_trimmed(df, column).select(*others, *decoded)


def drop_lines_containing(df: DataFrame, marker: str = "workclass", column: str = "line") -> DataFrame:
    """Drop every row whose ``column`` contains ``marker`` (case-sensitive substring).

    Used to remove header lines, including headers repeated in the middle of
    the input. A NULL text contains nothing and is kept.
    """
    if not marker:
        raise ValueError("marker must be a non-empty string")
    return df.where(~F.coalesce(F.col(column).contains(marker), F.lit(False)))


def cast_measure(
    df: DataFrame,
    measure: str = "capital_gain",
    column: str = "value",
    layout: Sequence[str] = CENSUS_LAYOUT,
) -> DataFrame:
    """Read the ``measure`` field of the delimited ``column`` as a double.

    The result keeps the other input columns and replaces ``column`` with
    ``measure``. A missing field or a text that is not a number fails the query.
    """
    raw = required_field(column, TRIMMED, field_position(layout, measure), measure)
    others = [F.col(c) for c in df.columns if c != column]
    return with_trimmed(df, column).select(*others, strict_double(raw, measure).alias(measure))


def encode_records(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    key_name: str = "key",
    value_name: str = "value",
) -> DataFrame:
    """Turn typed rows into keyed records: ``key`` as text and ``columns`` comma-joined.

    Every position is kept, a NULL becoming the empty string, so ``n`` columns
    always give ``n - 1`` commas. Doubles are written in Java notation and text
    is written unchanged, without quoting.
    """
    if not columns:
        raise ValueError("encode_records needs at least one column")
    value = F.concat_ws(",", *[text_of(c) for c in columns])
    return df.select(as_column(key).cast("string").alias(key_name), value.alias(value_name))
