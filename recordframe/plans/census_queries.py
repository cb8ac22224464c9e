"""Ready-to-run census queries over a folder of Parquet tables.

Each function takes a session and the folder holding ``census_lines``,
``census_records`` and ``census_people`` (one ``NAME.parquet`` each), runs one
job over the whole table and returns its result as a DataFrame. Jobs whose
product is a folder (keyed text, sequence files, a table) write into a new
folder under the session's shared folder and return what they wrote, read
back.

Beside each query stands SQL computing the same rows over the same tables,
for checking the query with another engine. The SQL splits a row as the jobs
do: ``string_split(rtrim(text, ','), ',')`` drops trailing empty fields, and
fields are 1-based.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordframe.operators.ranking import with_text_key_rank
from recordframe.operators.records import (
    cast_measure,
    decode_records,
    drop_lines_containing,
    encode_records,
)
from recordframe.operators.relational import group_avg, group_sum, project, select_equals
from recordframe.plans import jobs
from recordframe.session import new_output_path
from recordframe.sources.kv_text import read_kv_text, write_kv_text
from recordframe.sources.sequence_file import scan_sequence_file, write_sequence_file
from recordframe.sources.tables import read_table, write_table


def _write_and_read_kv(
    spark: SparkSession,
    result: DataFrame,
    name: str,
    key: str = "key",
    value: str = "value",
    value_type: str = "string",
    order: bool = True,
) -> DataFrame:
    path = new_output_path(spark, name)
    write_kv_text(result, path, key, value, order=order)
    return read_kv_text(spark, path, key, value, value_type)


# --- jobs over text lines -------------------------------------------------

PROJECTED_ATTRIBUTES_BY_OFFSET_SQL = """
SELECT CAST(byte_offset AS VARCHAR) AS key, concat_ws(',', f[1], f[3], f[5]) AS value
FROM (SELECT byte_offset, string_split(rtrim(line, ','), ',') AS f
      FROM census_lines WHERE NOT contains(line, 'workclass'))
"""


def run_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte offset and age, relationship, native_country of every non-header census line,
    written as ``key<TAB>value`` text ordered by key as text."""
    result = jobs.projection_job(read_table(spark, tables_dir, "census_lines"), ordered=True)
    return _write_and_read_kv(spark, result, "projection_job", order=False)


PRIVATE_LINES_BY_OFFSET_SQL = """
SELECT CAST(byte_offset AS VARCHAR) AS key, line AS value
FROM census_lines WHERE string_split(rtrim(line, ','), ',')[2] = 'Private'
"""


def run_text_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census lines whose workclass is exactly 'Private', keyed by byte offset, written as text."""
    result = jobs.text_selection_job(read_table(spark, tables_dir, "census_lines"), ordered=True)
    return _write_and_read_kv(spark, result, "text_selection_job", order=False)


MEAN_GAIN_BY_COUNTRY_OF_LINES_SQL = """
SELECT f[5] AS native_country, avg(CAST(trim(f[4]) AS DOUBLE)) AS avg_capital_gain
FROM (SELECT string_split(rtrim(line, ','), ',') AS f
      FROM census_lines WHERE NOT contains(line, 'workclass'))
GROUP BY 1
"""


def run_text_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean capital_gain per native_country over the census data lines, written as text."""
    result = jobs.text_average_job(read_table(spark, tables_dir, "census_lines"))
    return _write_and_read_kv(
        spark, result, "text_average_job", "native_country", "avg_capital_gain", "double"
    )


def run_lines_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census data lines written as sequence files of (Text, Text), read back as records."""
    result = jobs.lines_to_records(read_table(spark, tables_dir, "census_lines"))
    path = new_output_path(spark, "lines_to_records")
    write_sequence_file(result, path)
    return scan_sequence_file(spark, path)


# --- jobs over keyed records ----------------------------------------------

PRIVATE_RECORDS_SQL = """
SELECT key, value FROM census_records
WHERE string_split(rtrim(value, ','), ',')[2] = 'Private'
"""


def run_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census records whose workclass is exactly 'Private', written as text ordered by key."""
    result = jobs.selection_job(read_table(spark, tables_dir, "census_records"), ordered=True)
    return _write_and_read_kv(spark, result, "selection_job", order=False)


PLACEHOLDER_KEY_RECORDS_SQL = """
SELECT key, value FROM census_records WHERE key = '0'
"""


def run_key_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census records with the placeholder key '0', written as text.

    Every kept record has the same key, so the lines are in key order as they
    come and the job needs no sort (and no shuffle).
    """
    records = read_table(spark, tables_dir, "census_records")
    result = jobs.key_selection_job(records, "0")
    return _write_and_read_kv(spark, result, "key_selection_job", order=False)


MEAN_GAIN_BY_COUNTRY_OF_RECORDS_SQL = """
SELECT f[5] AS native_country, avg(CAST(trim(f[4]) AS DOUBLE)) AS avg_capital_gain
FROM (SELECT string_split(rtrim(value, ','), ',') AS f FROM census_records)
GROUP BY 1
"""


def run_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean capital_gain per native_country over all census records, written as text."""
    result = jobs.average_job(read_table(spark, tables_dir, "census_records"))
    return _write_and_read_kv(
        spark, result, "average_job", "native_country", "avg_capital_gain", "double"
    )


TOTAL_GAIN_BY_COUNTRY_OF_RECORDS_SQL = """
SELECT f[5] AS native_country, sum(CAST(trim(f[4]) AS DOUBLE)) AS sum_capital_gain
FROM (SELECT string_split(rtrim(value, ','), ',') AS f FROM census_records)
GROUP BY 1
"""


def run_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total capital_gain per native_country over all census records, written as text."""
    result = jobs.sum_job(read_table(spark, tables_dir, "census_records"))
    return _write_and_read_kv(
        spark, result, "sum_job", "native_country", "sum_capital_gain", "double"
    )


MEAN_GAIN_BY_COUNTRY_OF_PRIVATE_RECORDS_SQL = """
SELECT f[5] AS native_country, avg(CAST(trim(f[4]) AS DOUBLE)) AS avg_capital_gain
FROM (SELECT string_split(rtrim(value, ','), ',') AS f FROM census_records)
WHERE f[2] = 'Private'
GROUP BY 1
"""


def run_private_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean capital_gain per native_country over 'Private' census records, written as text."""
    result = jobs.private_average_job(read_table(spark, tables_dir, "census_records"))
    return _write_and_read_kv(
        spark, result, "private_average_job", "native_country", "avg_capital_gain", "double"
    )


PROJECTED_ATTRIBUTES_BY_KEY_SQL = """
SELECT key, concat_ws(',', f[1], f[3], f[5]) AS value
FROM (SELECT key, string_split(rtrim(value, ','), ',') AS f FROM census_records)
"""


def run_record_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and age, relationship, native_country of every census record, written as text."""
    result = jobs.record_projection_job(read_table(spark, tables_dir, "census_records"), ordered=True)
    return _write_and_read_kv(spark, result, "record_projection_job", order=False)


DECODED_RECORDS_WITH_NUMERIC_GAIN_SQL = """
SELECT key, f[1] AS age, f[2] AS workclass, f[3] AS relationship,
       CAST(trim(f[4]) AS DOUBLE) AS capital_gain, f[5] AS native_country
FROM (SELECT key, string_split(rtrim(value, ','), ',') AS f FROM census_records)
"""


def run_records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census records decoded into typed columns and stored as a new Parquet table."""
    result = jobs.records_to_table(read_table(spark, tables_dir, "census_records"))
    path = new_output_path(spark, "records_to_table")
    write_table(result, path)
    return spark.read.parquet(path)


RECORDS_AS_TEXT_LINES_SQL = """
SELECT key || chr(9) || value AS line FROM census_records
"""


def census_records_as_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every census record written as a ``key<TAB>value`` line, read back as lines."""
    path = new_output_path(spark, "write_kv_text")
    write_kv_text(read_table(spark, tables_dir, "census_records"), path, order=False)
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


DECODED_RECORDS_SQL = """
SELECT key, f[1] AS age, f[2] AS workclass, f[3] AS relationship,
       f[4] AS capital_gain, f[5] AS native_country
FROM (SELECT key, string_split(rtrim(value, ','), ',') AS f FROM census_records)
"""


def census_records_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every census record split into its five named text fields, key kept."""
    return decode_records(read_table(spark, tables_dir, "census_records"))


RECORD_GAINS_SQL = """
SELECT key, CAST(trim(string_split(rtrim(value, ','), ',')[4]) AS DOUBLE) AS capital_gain
FROM census_records
"""


def census_records_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and capital_gain as a double of every census record; fails on a non-number."""
    return cast_measure(read_table(spark, tables_dir, "census_records"), "capital_gain")


RECORDS_RANKED_BY_TEXT_KEY_SQL = """
SELECT key, value, rank() OVER (ORDER BY key) AS key_rank FROM census_records
"""


def census_records_ranked_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census records ordered by key as text, with the rank of each key."""
    return with_text_key_rank(read_table(spark, tables_dir, "census_records"), "key", "key_rank")


LINES_WITHOUT_HEADER_MARKER_SQL = """
SELECT file_name, byte_offset, line FROM census_lines WHERE NOT contains(line, 'workclass')
"""


def census_lines_without_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census lines that do not contain the header marker 'workclass'."""
    lines = read_table(spark, tables_dir, "census_lines")
    return drop_lines_containing(lines.select("file_name", "byte_offset", "line"), "workclass")


def _write_and_read_table(spark: SparkSession, result: DataFrame, name: str) -> DataFrame:
    path = new_output_path(spark, name)
    write_table(result, path)
    return spark.read.parquet(path)


RECORDS_WITH_CONTINENT_SQL = """
SELECT r.key, r.value, r.native_country, c.continent
FROM (SELECT key, value, string_split(rtrim(value, ','), ',')[5] AS native_country FROM census_records) r
LEFT JOIN (SELECT key, string_split(rtrim(value, ','), ',')[2] AS continent FROM country_records) c
ON r.native_country = c.key
"""


def run_country_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census records with the continent of their native_country, stored as a new table."""
    records, countries = (read_table(spark, tables_dir, name) for name in ("census_records", "country_records"))
    return _write_and_read_table(spark, jobs.country_join_job(records, countries), "country_join_job")


COUNTS_AND_MEAN_GAIN_BY_ALL_ATTRIBUTES_SQL = """
SELECT workclass, relationship, native_country, count(*) AS record_count, avg(gain) AS avg_capital_gain
FROM (SELECT f[2] AS workclass, f[3] AS relationship, CAST(trim(f[4]) AS DOUBLE) AS gain, f[5] AS native_country
      FROM (SELECT string_split(rtrim(value, ','), ',') AS f FROM census_records))
GROUP BY CUBE (workclass, relationship, native_country)
"""


def run_cross_tabulation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and mean capital_gain by workclass, relationship and native_country, with all subtotals."""
    result = jobs.cross_tabulation_job(read_table(spark, tables_dir, "census_records"))
    return _write_and_read_table(spark, result, "cross_tabulation_job")


TEXTS_HELD_UNEQUALLY_OFTEN_SQL = """
SELECT value, CAST(sum(l) AS BIGINT) AS line_count, CAST(sum(r) AS BIGINT) AS record_count
FROM (SELECT line AS value, 1 AS l, 0 AS r FROM census_lines WHERE NOT contains(line, 'workclass')
      UNION ALL SELECT value, 0 AS l, 1 AS r FROM census_records)
GROUP BY value HAVING sum(l) <> sum(r)
"""


def run_compare_inputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the census text files and the census records do not hold equally often."""
    lines, records = (read_table(spark, tables_dir, name) for name in ("census_lines", "census_records"))
    return jobs.compare_inputs_job(lines, records)


def run_clean_census_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census lines as a clean typed table; unusable lines are stored apart, in a table of their own."""
    clean, unusable = jobs.clean_census_job(read_table(spark, tables_dir, "census_lines"))
    write_table(unusable, new_output_path(spark, "clean_census_job-unusable"))
    return _write_and_read_table(spark, clean, "clean_census_job")


# --- queries over the typed census table ----------------------------------

PEOPLE_COUNTRY_AND_AGE_SQL = """
SELECT native_country, age FROM census_people
"""


def census_people_country_and_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """native_country and age of every person, in that order."""
    return project(read_table(spark, tables_dir, "census_people"), ["native_country", "age"])


PRIVATE_PEOPLE_SQL = """
SELECT * FROM census_people WHERE workclass = 'Private'
"""


def census_people_private(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose workclass is exactly 'Private'."""
    return select_equals(read_table(spark, tables_dir, "census_people"), "workclass", "Private")


MEAN_GAIN_BY_COUNTRY_OF_PEOPLE_SQL = """
SELECT native_country, avg(capital_gain) AS avg_capital_gain FROM census_people GROUP BY 1
"""


def census_people_mean_gain_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean capital_gain per native_country over the typed census table."""
    return group_avg(read_table(spark, tables_dir, "census_people"), "native_country", "capital_gain")


TOTAL_GAIN_BY_COUNTRY_OF_PEOPLE_SQL = """
SELECT native_country, sum(capital_gain) AS sum_capital_gain FROM census_people GROUP BY 1
"""


def census_people_total_gain_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total capital_gain per native_country over the typed census table."""
    return group_sum(read_table(spark, tables_dir, "census_people"), "native_country", "capital_gain")


MEAN_GAIN_BY_COUNTRY_OF_PRIVATE_PEOPLE_SQL = """
SELECT native_country, avg(capital_gain) AS avg_capital_gain
FROM census_people WHERE workclass = 'Private' GROUP BY 1
"""


def census_people_private_mean_gain_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean capital_gain per native_country over people whose workclass is exactly 'Private'."""
    people = select_equals(read_table(spark, tables_dir, "census_people"), "workclass", "Private")
    return group_avg(people, "native_country", "capital_gain")


PEOPLE_AS_RECORDS_SQL = """
SELECT CAST(person_id AS VARCHAR) AS key,
       concat_ws(',', coalesce(CAST(age AS VARCHAR), ''), coalesce(workclass, ''),
                 coalesce(relationship, ''), coalesce(CAST(capital_gain AS VARCHAR), ''),
                 coalesce(native_country, '')) AS value
FROM census_people
"""


def census_people_as_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person as a keyed record: person_id as key, the five attributes comma-joined."""
    people = read_table(spark, tables_dir, "census_people")
    return encode_records(
        people,
        "person_id",
        ["age", "workclass", "relationship", "capital_gain", "native_country"],
    )
