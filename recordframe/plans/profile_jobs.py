"""Jobs that show what the census records hold before other jobs use them.

Like the other jobs they take keyed records (``key`` and a delimited ``value``) and split
values at every comma. A record that lacks a needed field, or whose measure is not a
number, fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordframe.functions.fields import CENSUS_LAYOUT, TRIMMED, field_position, required_field, strict_double, with_trimmed
from recordframe.operators.profiles import frequent_values, sample_per_group
from recordframe.operators.quantiles import group_quantiles
from recordframe.operators.records import decode_records
from recordframe.operators.spelling import nearest_spellings

QUARTILES_AND_TAIL = {"q1": 25, "median": 50, "q3": 75, "p95": 95, "p99": 99}


def _with_fields(records: DataFrame, names: Sequence[str], layout: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``key``, ``value``, the columns to ``keep`` and the named fields as text."""
    fields = [required_field("value", TRIMMED, field_position(layout, name), name).alias(name) for name in names]
    return with_trimmed(records.select("key", "value", *keep), "value").select("key", "value", *keep, *fields)


def gain_quantiles_job(
    records: DataFrame,
    by: str = "native_country",
    measure: str = "capital_gain",
    percents: Mapping[str, int] = QUARTILES_AND_TAIL,
    layout: Sequence[str] = CENSUS_LAYOUT,
) -> DataFrame:
    """Exact percentiles of ``measure`` per distinct ``by`` text, a column each."""
    fields = _with_fields(records, [by, measure], layout)
    return group_quantiles(fields.select(by, strict_double(measure, measure).alias(measure)), by, measure, percents)


def country_spelling_job(
    records: DataFrame,
    countries: DataFrame,
    edits: int = 2,
    by: str = "native_country",
    layout: Sequence[str] = CENSUS_LAYOUT,
) -> DataFrame:
    """The ``by`` texts that are no key of ``countries``, how many records have them, and the nearest keys.

    A text has one row per nearest key within ``edits`` characters, or one without a suggestion.
    """
    counts = _with_fields(records, [by], layout).groupBy(by).agg(F.count("*").alias("record_count"))
    known = countries.select("key").distinct()
    unknown = counts.join(known, counts[by] == known["key"], "left_anti")
    nearest = nearest_spellings(unknown.select(by), known, edits)
    return nearest.join(unknown, nearest["text"] == unknown[by]).select(by, "suggestion", "distance", "record_count")


def country_sample_job(
    records: DataFrame, size: int = 100, seed: int = 0, by: str = "native_country", layout: Sequence[str] = CENSUS_LAYOUT
) -> DataFrame:
    """``size`` random records of each ``by`` text, or all if it has fewer; the same seed draws the same ones."""
    # Equal records are counted before their field is read: its text need not be shuffled as well.
    # Where counting spills, records leave it sorted; alike values side by side compress better than keys.
    counted = records.groupBy("value", "key").agg(F.count("*").alias("__copies"))
    return sample_per_group(with_country(counted, by, layout, ["__copies"]), by, size, seed, "__copies")


def frequent_values_job(records: DataFrame, one_in: int = 100, layout: Sequence[str] = CENSUS_LAYOUT) -> DataFrame:
    """The texts that one in ``one_in`` records has as its key or in a field, with their counts."""
    return frequent_values(decode_records(records.select("key", "value"), "value", layout), one_in)


def household_types_job(
    records: DataFrame,
    no_household: str = "0",
    member: str = "relationship",
    measure: str = "capital_gain",
    layout: Sequence[str] = CENSUS_LAYOUT,
) -> DataFrame:
    """Households of each makeup, and the mean of their total ``measure``.

    Records with equal keys are one household, those with the key ``no_household`` none. Its
    makeup is the sorted ``member`` texts of all its records, joined by commas.
    """
    people = _with_fields(records.where(F.col("key") != no_household), [member, measure], layout)
    # A household's equal members are counted first, so that a key with very many records stays small.
    kinds = people.groupBy("key", member).agg(F.count("*").alias("times"), F.sum(strict_double(measure, measure)).alias("gain"))
    members = F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(member).alias("member"), "times"))),
        lambda kind: F.array_repeat(kind["member"], kind["times"].cast("int")),
    )
    households = kinds.groupBy("key").agg(F.array_join(F.flatten(members), ",").alias("makeup"), F.sum("gain").alias("gain"))
    return households.groupBy("makeup").agg(
        F.count("*").alias("household_count"), F.avg("gain").alias("avg_household_gain")
    )


def with_country(
    records: DataFrame, by: str = "native_country", layout: Sequence[str] = CENSUS_LAYOUT, keep: Sequence[str] = ()
) -> DataFrame:
    """Keyed records with their ``by`` field in front, and the columns to ``keep`` behind."""
    return _with_fields(records, [by], layout, keep).select(by, "key", "value", *keep)
