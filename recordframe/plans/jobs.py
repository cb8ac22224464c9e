"""The census jobs, composed from the operators.

Each job takes the DataFrame it reads (text lines with ``byte_offset`` and
``line``, or keyed records with ``key`` and ``value``) and returns its result
lazily; the sinks in :mod:`recordframe.sources` write it. Parameters default
to the census queries: project age, relationship and native_country; select
workclass ``'Private'``; average or total capital_gain by native_country.

Plans, as Spark runs them:

* projections and selections are one scan-filter-project stage with no
  shuffle. With ``ordered`` they add one range sort by key as text, placed
  after the filters but before any decoding: Spark runs the stage below a
  range sort twice (once to sample the keys), and this way the second run
  only reads and filters, while the split into fields happens once, after
  the shuffle, spread over all the sorted partitions;
* the grouped jobs add one hash exchange that carries a partial sum and count
  per group and task, never the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordframe.functions.fields import (
    CENSUS_LAYOUT,
    TRIMMED,
    field_at,
    field_equals,
    field_position,
    required_field,
    strict_double,
    with_trimmed,
)
from recordframe.operators.records import decode_records, drop_lines_containing, encode_records
from recordframe.operators.relational import group_avg, group_sum, select_equals, sort_by_text_key

PROJECTED = ("age", "relationship", "native_country")
HEADER_MARKER = "workclass"


def _keep_field_equal(
    df: DataFrame, column: str, attribute: str, value: str, layout: Sequence[str]
) -> DataFrame:
    """Rows whose delimited ``column`` has ``attribute`` equal to ``value``.

    A row too short to have the attribute is not kept.
    """
    if not isinstance(value, str):
        raise TypeError(f"the selection value must be text, not {value!r}")
    return df.where(field_equals(column, field_position(layout, attribute), value))


def group_and_measure(
    df: DataFrame, column: str, by: str, measure: str, layout: Sequence[str]
) -> DataFrame:
    """``by`` as text and ``measure`` as a double, from the delimited ``column``.

    A row lacking either field, or whose measure is not a number, fails the
    query. Both columns always feed the aggregate together, so only the
    later of the two fields needs the existence test: a row that has it has
    the earlier one too.
    """
    positions = {by: field_position(layout, by), measure: field_position(layout, measure)}
    last = max(positions, key=positions.get)
    fields = {
        name: required_field(column, TRIMMED, pos, name) if name == last else field_at(TRIMMED, pos)
        for name, pos in positions.items()
    }
    return with_trimmed(df, column).select(
        fields[by].alias(by), strict_double(fields[measure], measure).alias(measure)
    )


def projection_job(
    lines: DataFrame,
    attributes: Sequence[str] = PROJECTED,
    header_marker: str = HEADER_MARKER,
    layout: Sequence[str] = CENSUS_LAYOUT,
    ordered: bool = False,
) -> DataFrame:
    """Text lines to ``key`` (the line's byte offset as text) and the chosen attributes.

    Lines containing ``header_marker`` are dropped; the attributes are joined
    with commas, spelled exactly as in the line. A kept line lacking one of
    them fails the query. With ``ordered`` the rows come sorted by key as text.
    """
    keyed = lines.select(F.col("byte_offset").cast("string").alias("key"), "line")
    kept = drop_lines_containing(keyed, header_marker, "line")
    if ordered:
        kept = sort_by_text_key(kept, "key")
    return encode_records(decode_records(kept, "line", layout), "key", attributes)


def record_projection_job(
    records: DataFrame,
    attributes: Sequence[str] = PROJECTED,
    layout: Sequence[str] = CENSUS_LAYOUT,
    ordered: bool = False,
) -> DataFrame:
    """Keyed records to their key and the chosen attributes, one row per record.

    With ``ordered`` the rows come sorted by key as text.
    """
    records = records.select("key", "value")
    if ordered:
        records = sort_by_text_key(records, "key")
    return encode_records(decode_records(records, "value", layout), "key", attributes)


def selection_job(
    records: DataFrame,
    attribute: str = "workclass",
    value: str = "Private",
    layout: Sequence[str] = CENSUS_LAYOUT,
    ordered: bool = False,
) -> DataFrame:
    """Keyed records whose ``attribute`` is exactly ``value``, passed through unchanged.

    With ``ordered`` the rows come sorted by key as text.
    """
    kept = _keep_field_equal(records, "value", attribute, value, layout).select("key", "value")
    return sort_by_text_key(kept, "key") if ordered else kept


def key_selection_job(records: DataFrame, key: str = "0", ordered: bool = False) -> DataFrame:
    """Keyed records whose key is exactly ``key``, compared as text; values are not decoded.

    With ``ordered`` the rows come sorted by key. Every kept row has the same
    key, so the sort's tiebreak is what spreads them over several partitions.
    """
    kept = select_equals(records.select("key", "value"), "key", key)
    return sort_by_text_key(kept, "key") if ordered else kept


def text_selection_job(
    lines: DataFrame,
    attribute: str = "workclass",
    value: str = "Private",
    layout: Sequence[str] = CENSUS_LAYOUT,
    ordered: bool = False,
) -> DataFrame:
    """Text lines whose ``attribute`` is exactly ``value``: byte offset as ``key``, line as ``value``.

    With ``ordered`` the rows come sorted by key as text.
    """
    kept = _keep_field_equal(lines, "line", attribute, value, layout)
    kept = kept.select(F.col("byte_offset").cast("string").alias("key"), F.col("line").alias("value"))
    return sort_by_text_key(kept, "key") if ordered else kept


def average_job(
    records: DataFrame,
    by: str = "native_country",
    measure: str = "capital_gain",
    layout: Sequence[str] = CENSUS_LAYOUT,
) -> DataFrame:
    """Mean of ``measure`` per distinct ``by`` text over all keyed records."""
    return group_avg(group_and_measure(records, "value", by, measure, layout), by, measure)


def sum_job(
    records: DataFrame,
    by: str = "native_country",
    measure: str = "capital_gain",
    layout: Sequence[str] = CENSUS_LAYOUT,
) -> DataFrame:
    """Total of ``measure`` per distinct ``by`` text over all keyed records."""
    return group_sum(group_and_measure(records, "value", by, measure, layout), by, measure)


def text_average_job(
    lines: DataFrame,
    by: str = "native_country",
    measure: str = "capital_gain",
    header_marker: str = HEADER_MARKER,
    layout: Sequence[str] = CENSUS_LAYOUT,
) -> DataFrame:
    """Mean of ``measure`` per ``by`` over text lines, header lines dropped."""
    kept = drop_lines_containing(lines, header_marker, "line")
    return group_avg(group_and_measure(kept, "line", by, measure, layout), by, measure)


def private_average_job(
    records: DataFrame,
    attribute: str = "workclass",
    value: str = "Private",
    by: str = "native_country",
    measure: str = "capital_gain",
    layout: Sequence[str] = CENSUS_LAYOUT,
) -> DataFrame:
    """Selection followed by the mean: ``measure`` per ``by`` over records whose
    ``attribute`` is exactly ``value``."""
    kept = selection_job(records, attribute, value, layout)
    return average_job(kept, by, measure, layout)


def lines_to_records(lines: DataFrame, header_marker: str = HEADER_MARKER) -> DataFrame:
    """Data lines of text files as keyed records, the input form of the record jobs.

    Header lines are dropped; each other line becomes one record whose value
    is the line unchanged and whose key is the line's byte offset as text.
    """
    kept = drop_lines_containing(lines, header_marker, "line")
    return kept.select(F.col("byte_offset").cast("string").alias("key"), F.col("line").alias("value"))


def records_to_table(
    records: DataFrame,
    measure: str = "capital_gain",
    layout: Sequence[str] = CENSUS_LAYOUT,
) -> DataFrame:
    """Keyed records decoded into one column per attribute, ``measure`` as a double.

    A record with fewer fields than ``layout``, or a measure that is not a
    number, fails the query.
    """
    decoded = decode_records(records.select("key", "value"), "value", layout)
    columns = [
        strict_double(F.col(name), measure).alias(name) if name == measure else F.col(name)
        for name in decoded.columns
    ]
    return decoded.select(*columns)


def country_join_job(
    records: DataFrame, countries: DataFrame, by: str = "native_country", layout: Sequence[str] = CENSUS_LAYOUT
) -> DataFrame:
    """Keyed records with the continent of their country.

    A record's ``by`` text is matched exactly with the keys of ``countries``,
    whose value has the continent as its second field. A country listed several
    times repeats the record once for each entry; a record without a match
    stays, with a NULL continent. A row that lacks a needed field fails the query.
    """
    position = field_position(layout, by)
    left = with_trimmed(records.select("key", "value"), "value").select(
        "key", "value", required_field("value", TRIMMED, position, by).alias(by)
    )
    right = with_trimmed(countries.select("key", "value"), "value").select(
        F.col("key").alias("country"), required_field("value", TRIMMED, 2, "continent").alias("continent")
    )
    return left.join(right, left[by] == right["country"], "left").select("key", "value", by, "continent")


def cross_tabulation_job(
    records: DataFrame,
    by: Sequence[str] = ("workclass", "relationship", "native_country"),
    measure: str = "capital_gain",
    layout: Sequence[str] = CENSUS_LAYOUT,
) -> DataFrame:
    """Record count and mean of ``measure`` for every combination of ``by``, with all subtotals.

    An attribute that a subtotal sums over is NULL. A missing field, or a
    measure that is not a number, fails the query.
    """
    fields = {name: required_field("value", TRIMMED, field_position(layout, name), name) for name in (*by, measure)}
    rows = with_trimmed(records.select("value"), "value").select(
        *[fields[name].alias(name) for name in by], strict_double(fields[measure], measure).alias(measure)
    )
    return rows.cube(*by).agg(F.count("*").alias("record_count"), F.avg(measure).alias(f"avg_{measure}"))


def compare_inputs_job(lines: DataFrame, records: DataFrame, header_marker: str = HEADER_MARKER) -> DataFrame:
    """Texts that the data lines and the record values do not hold equally often, with both counts."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    texts = drop_lines_containing(lines, header_marker, "line").select(
        F.col("line").alias("value"), one.alias("line_count"), none.alias("record_count")
    )
    values = records.select("value", none.alias("line_count"), one.alias("record_count"))
    counts = texts.unionByName(values).groupBy("value").agg(
        F.sum("line_count").alias("line_count"), F.sum("record_count").alias("record_count")
    )
    return counts.where("line_count <> record_count")


def _fields_with_quotes(line: Column) -> Column:
    """The line's fields without the spaces around them; commas between double quotes are data."""
    quoted = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(r' *("[^"]*"|[^,]*?) *,'), F.lit(1))
    # Few lines hold quotes, and the others are split much faster without the pattern.
    return F.when(line.contains('"'), quoted).otherwise(F.transform(F.split(line, ",", -1), lambda field: F.trim(field)))


def _known(field: Column) -> Column:
    """The field without its quotes, or NULL where it is empty or unknown."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    text = F.when(quoted, F.substr(field, F.lit(2), F.length(field) - 2)).otherwise(field)
    return F.when(~text.isin("", "?"), text)


def clean_census_job(lines: DataFrame, header_marker: str = HEADER_MARKER) -> tuple[DataFrame, DataFrame]:
    """Data lines as typed rows with one spelling per value, and the lines that are no such rows.

    Commas inside double quotes are data, spaces around fields are not. Text
    is lower-cased; ``?`` and empty fields become NULL. Lines with fewer than
    five fields, or whose age or capital_gain is not a number, are returned
    unchanged as the second result.
    """
    # Exploding a list of one makes Spark split each line once, however often its fields are used below.
    fields = F.explode(F.array(F.transform(_fields_with_quotes(F.col("line")), _known)))
    split = (
        drop_lines_containing(lines.select("file_name", "byte_offset", "line"), header_marker, "line")
        .select("*", fields.alias("fields"))
        .select("*", *[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(CENSUS_LAYOUT)], F.size("fields").alias("n"))
    )
    age = F.when(F.col("age").rlike(r"^[+-]?[0-9]+$"), F.col("age").try_cast("int"))
    number = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
    gain = F.when(F.col("capital_gain").rlike(number), F.col("capital_gain").try_cast("double"))
    usable = (
        (F.col("n") >= len(CENSUS_LAYOUT))
        & (F.col("age").isNull() | age.isNotNull())
        & (F.col("capital_gain").isNull() | gain.isNotNull())
    )
    clean = split.where(usable).select(
        "file_name",
        "byte_offset",
        age.alias("age"),
        F.lower("workclass").alias("workclass"),
        F.lower("relationship").alias("relationship"),
        gain.alias("capital_gain"),
        F.lower("native_country").alias("native_country"),
    )
    return clean, split.where(~usable).select("file_name", "byte_offset", "line")
