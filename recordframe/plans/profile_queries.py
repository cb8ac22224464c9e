"""Ready-to-run profiles of the census tables in a folder, each with SQL computing the same rows where SQL can."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordframe.functions.fields import CENSUS_LAYOUT
from recordframe.operators.profiles import attribute_dependence, frontier
from recordframe.plans import profile_jobs as jobs
from recordframe.session import new_output_path
from recordframe.sources.by_value import write_by_value
from recordframe.sources.tables import read_table

GAIN_PERCENTILES_BY_COUNTRY_SQL = """
SELECT native_country,
       quantile_disc(gain, 0.25) AS q1, quantile_disc(gain, 0.5) AS median, quantile_disc(gain, 0.75) AS q3,
       quantile_disc(gain, 0.95) AS p95, quantile_disc(gain, 0.99) AS p99
FROM (SELECT f[5] AS native_country, CAST(trim(f[4]) AS DOUBLE) AS gain
      FROM (SELECT string_split(rtrim(value, ','), ',') AS f FROM census_records))
GROUP BY 1
"""


def run_gain_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and upper percentiles of capital_gain per native_country."""
    return jobs.gain_quantiles_job(read_table(spark, tables_dir, "census_records"))


def run_country_spelling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries that the country records don't know, with the known country probably meant."""
    records, countries = (read_table(spark, tables_dir, name) for name in ("census_records", "country_records"))
    return jobs.country_spelling_job(records, countries)


def run_country_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable random sample of 100 records of each native_country."""
    return jobs.country_sample_job(read_table(spark, tables_dir, "census_records"))


FREQUENT_TEXTS_SQL = """
WITH fields AS (SELECT key, string_split(rtrim(value, ','), ',') AS f FROM census_records)
SELECT attribute, value, count(*) AS record_count
FROM (SELECT unnest(['key', 'age', 'workclass', 'relationship', 'capital_gain', 'native_country']) AS attribute,
             unnest([key, f[1], f[2], f[3], f[4], f[5]]) AS value FROM fields)
GROUP BY ALL HAVING count(*) * 100 >= (SELECT count(*) FROM census_records)
"""


def run_frequent_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and field texts that one in a hundred census records has."""
    return jobs.frequent_values_job(read_table(spark, tables_dir, "census_records"))


HOUSEHOLDS_BY_MAKEUP_SQL = """
SELECT makeup, count(*) AS household_count, avg(gain) AS avg_household_gain
FROM (SELECT key, string_agg(f[3], ',' ORDER BY f[3]) AS makeup, sum(CAST(trim(f[4]) AS DOUBLE)) AS gain
      FROM (SELECT key, string_split(rtrim(value, ','), ',') AS f FROM census_records WHERE key <> '0')
      GROUP BY key)
GROUP BY makeup
"""


def run_household_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many households have each makeup of relationships, and their mean total capital_gain."""
    return jobs.household_types_job(read_table(spark, tables_dir, "census_records"))


RECORDS_WITH_COUNTRY_SQL = """
SELECT string_split(rtrim(value, ','), ',')[5] AS native_country, key, value FROM census_records
"""


def run_records_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census records stored so that one native_country can be read without the others, read back whole."""
    path = new_output_path(spark, "records_by_country_job")
    records = jobs.with_country(read_table(spark, tables_dir, "census_records"))
    write_by_value(records, path, "native_country")
    return spark.read.parquet(path).select("native_country", "key", "value")


EXPLAINED_PEOPLE_BY_ATTRIBUTE_SET_SQL = """
WITH counts AS (
  SELECT age, workclass, relationship, capital_gain, native_country, count(*) AS rows,
         [grouping(age) = 0, grouping(workclass) = 0, grouping(relationship) = 0,
          grouping(capital_gain) = 0, grouping(native_country) = 0] AS used
  FROM census_people GROUP BY CUBE (age, workclass, relationship, capital_gain, native_country)),
most AS (
  SELECT ['age', 'workclass', 'relationship', 'capital_gain', 'native_country'][d] AS dependent,
         concat_ws(',', CASE WHEN d <> 1 AND used[1] THEN 'age' END, CASE WHEN d <> 2 AND used[2] THEN 'workclass' END,
                   CASE WHEN d <> 3 AND used[3] THEN 'relationship' END, CASE WHEN d <> 4 AND used[4] THEN 'capital_gain' END,
                   CASE WHEN d <> 5 AND used[5] THEN 'native_country' END) AS determinants,
         max(rows) AS rows
  FROM counts, (SELECT unnest([1, 2, 3, 4, 5]) AS d) WHERE used[d]
  GROUP BY d, used, CASE WHEN d <> 1 THEN age END, CASE WHEN d <> 2 THEN workclass END,
           CASE WHEN d <> 3 THEN relationship END, CASE WHEN d <> 4 THEN capital_gain END,
           CASE WHEN d <> 5 THEN native_country END)
SELECT dependent, determinants, CAST(sum(rows) AS BIGINT) AS explained_count,
       sum(rows) = (SELECT count(*) FROM census_people) AS determines
FROM most GROUP BY dependent, determinants
"""


def people_attribute_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each set of the census attributes determines each other one."""
    return attribute_dependence(read_table(spark, tables_dir, "census_people"), CENSUS_LAYOUT)


PEOPLE_UNBEATEN_IN_AGE_AND_GAIN_SQL = """
SELECT person_id, native_country, age, capital_gain FROM census_people p
WHERE age IS NOT NULL AND capital_gain IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM census_people q
  WHERE q.native_country IS NOT DISTINCT FROM p.native_country AND q.age >= p.age AND q.capital_gain >= p.capital_gain
    AND (q.age > p.age OR q.capital_gain > p.capital_gain))
"""


def people_gain_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whom nobody of the same native_country beats in both age and capital_gain."""
    people = read_table(spark, tables_dir, "census_people")
    return frontier(people.select("person_id", "native_country", "age", "capital_gain"), "native_country", "age", "capital_gain")
