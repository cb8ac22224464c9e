"""Column expressions for comma-delimited rows.

A delimited row is split the way Java's ``String.split(",")`` splits it: at
every comma, with quotes and spaces kept as ordinary data, interior empty
fields kept as empty strings and trailing empty fields removed. A row made only
of commas therefore has no fields at all, while an empty row has one empty
field.

Fields are read by position, straight from the text with trailing commas
removed (``substring_index`` around the ``p``-th comma), so that no array of
all fields is built per row; ``split_fields`` gives that array when wanted.
A field the caller needs but the row lacks fails the query with
``raise_error`` instead of yielding NULL, and a measure that is not a number
fails it the same way; both work whether or not ANSI mode is on.
Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The census row layout: the five attribute names, in field order.
CENSUS_LAYOUT = ("age", "workclass", "relationship", "capital_gain", "native_country")


def as_column(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def field_position(layout: tuple[str, ...] | list[str], name: str) -> int:
    """1-based position of attribute ``name`` in ``layout``."""
    try:
        return list(layout).index(name) + 1
    except ValueError:
        raise ValueError(f"unknown attribute {name!r}; the layout has {list(layout)}") from None


def split_fields(text: str | Column) -> Column:
    """Array of the comma-separated fields of ``text``, trailing empties removed."""
    text = as_column(text)
    trimmed = F.rtrim(text, F.lit(","))
    only_commas = (trimmed == F.lit("")) & (text != F.lit(""))
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",", -1)
    )


# Column holding a row's text with trailing commas removed; see ``with_trimmed``.
TRIMMED = "__trimmed"


def trimmed_text(text: str | Column) -> Column:
    """``text`` without its trailing commas, whose fields are exactly the row's fields."""
    return F.rtrim(as_column(text), F.lit(","))


def with_trimmed(df: DataFrame, text: str) -> DataFrame:
    """``df`` plus a ``__trimmed`` column: column ``text`` without trailing commas.

    Computing it in its own projection lets every later field lookup share
    it: Spark keeps a projection separate when merging it would repeat an
    expression that is not cheap.
    """
    return df.withColumn(TRIMMED, trimmed_text(text))


def has_field(text: str | Column, trimmed: str | Column, position: int) -> Column:
    """Whether the row ``text`` (trimmed: ``trimmed``) has field ``position`` (1-based).

    The first field exists unless the row is made only of commas; field ``p``
    exists when the trimmed text holds at least ``p - 1`` commas.
    """
    text, trimmed = as_column(text), as_column(trimmed)
    if position < 1:
        raise ValueError("field positions start at 1")
    if position == 1:
        return ~((trimmed == F.lit("")) & (text != F.lit("")))
    return F.substring_index(trimmed, ",", position - 1) != trimmed


def field_at(trimmed: str | Column, position: int) -> Column:
    """Text of field ``position`` (1-based) of a trimmed row that has that field.

    Taking the text before the ``position``-th comma, then after the last
    comma of that, reads one field without building the array of all fields.
    """
    return F.substring_index(F.substring_index(as_column(trimmed), ",", position), ",", -1)


def required_field(
    text: str | Column, trimmed: str | Column, position: int, name: str
) -> Column:
    """Field ``position`` (1-based) of the row; fails the query if the row lacks it."""
    message = F.concat(
        F.lit(f"record lacks field {position} ({name}): "),
        F.coalesce(as_column(text), F.lit("NULL")),
    )
    return F.when(has_field(text, trimmed, position), field_at(trimmed, position)).otherwise(
        F.raise_error(message)
    )


def optional_field(text: str | Column, trimmed: str | Column, position: int) -> Column:
    """Field ``position`` (1-based) of the row, or NULL if the row is shorter."""
    return F.when(has_field(text, trimmed, position), field_at(trimmed, position))


def field_equals(text: str | Column, position: int, value: str) -> Column:
    """Whether field ``position`` (1-based) of the row ``text`` is exactly ``value``.

    A row too short to have the field gives false. For a non-empty value the
    trailing-comma trim is not needed: a field equal to it is never a trailing
    empty field, so the test reads the text as it is.
    """
    text = as_column(text)
    if "," in value:
        return F.lit(False)
    if value == "":
        field = optional_field(text, trimmed_text(text), position)
        return field.isNotNull() & (field == F.lit(""))
    field = F.substring_index(F.substring_index(text, ",", position), ",", -1)
    if position == 1:
        return field == F.lit(value)
    return (F.substring_index(text, ",", position - 1) != text) & (field == F.lit(value))


# Spellings of the special values that Java's Double.parseDouble accepts
# (after trimming): exactly NaN and Infinity, with an optional sign.
JAVA_SPECIAL_VALUE = r"^\s*[+-]?(NaN|Infinity)\s*$"


def strict_double(text: str | Column, name: str = "measure") -> Column:
    """``text`` read as a double; fails the query on text that is not a number.

    Surrounding spaces, leading zeros, fractions and exponents are accepted, as
    are Java's ``1d`` and hexadecimal forms and its ``NaN`` and ``Infinity``.
    Spark alone would also take ``nan``, ``inf`` or ``infinity`` in any case;
    those fail here, as they do in Java. An overflowing exponent gives
    infinity in both. NULL stays NULL.
    """
    text = as_column(text)
    parsed = text.try_cast("double")
    special = F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf")))
    allowed = text.rlike(r"[0-9]") | text.rlike(JAVA_SPECIAL_VALUE)
    bad = (parsed.isNull() & text.isNotNull()) | (special & ~allowed)
    message = F.concat(F.lit(f"{name} is not a number: '"), text, F.lit("'"))
    return F.when(bad, F.raise_error(message)).otherwise(parsed)


def text_of(value: str | Column) -> Column:
    """Text form of a value as written by the sinks.

    Doubles print in Java notation (``1000.0``, ``1.0E7``, ``1.0E-4``), which is
    what Spark's cast to string produces; NULL prints as the empty string.
    """
    return F.coalesce(as_column(value).cast("string"), F.lit(""))
