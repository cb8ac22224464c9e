"""The ready-to-run census queries against their SQL, on the small test tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from recordframe.plans import census_queries as q
from recordframe.plans import profile_queries as profiles

TABLES = ["census_lines", "census_records", "census_people"]

CASES = [
    (q.run_projection_job, q.PROJECTED_ATTRIBUTES_BY_OFFSET_SQL),
    (q.run_text_selection_job, q.PRIVATE_LINES_BY_OFFSET_SQL),
    (q.run_text_average_job, q.MEAN_GAIN_BY_COUNTRY_OF_LINES_SQL),
    (q.run_selection_job, q.PRIVATE_RECORDS_SQL),
    (q.run_key_selection_job, q.PLACEHOLDER_KEY_RECORDS_SQL),
    (q.run_average_job, q.MEAN_GAIN_BY_COUNTRY_OF_RECORDS_SQL),
    (q.run_sum_job, q.TOTAL_GAIN_BY_COUNTRY_OF_RECORDS_SQL),
    (q.run_private_average_job, q.MEAN_GAIN_BY_COUNTRY_OF_PRIVATE_RECORDS_SQL),
    (q.run_record_projection_job, q.PROJECTED_ATTRIBUTES_BY_KEY_SQL),
    (q.run_records_to_table, q.DECODED_RECORDS_WITH_NUMERIC_GAIN_SQL),
    (q.census_records_as_text_lines, q.RECORDS_AS_TEXT_LINES_SQL),
    (q.census_records_decoded, q.DECODED_RECORDS_SQL),
    (q.census_records_gain, q.RECORD_GAINS_SQL),
    (q.census_records_ranked_by_key, q.RECORDS_RANKED_BY_TEXT_KEY_SQL),
    (q.census_lines_without_headers, q.LINES_WITHOUT_HEADER_MARKER_SQL),
    (q.census_people_country_and_age, q.PEOPLE_COUNTRY_AND_AGE_SQL),
    (q.census_people_private, q.PRIVATE_PEOPLE_SQL),
    (q.census_people_mean_gain_by_country, q.MEAN_GAIN_BY_COUNTRY_OF_PEOPLE_SQL),
    (q.census_people_total_gain_by_country, q.TOTAL_GAIN_BY_COUNTRY_OF_PEOPLE_SQL),
    (q.census_people_private_mean_gain_by_country, q.MEAN_GAIN_BY_COUNTRY_OF_PRIVATE_PEOPLE_SQL),
    (q.census_people_as_records, q.PEOPLE_AS_RECORDS_SQL),
    (profiles.run_gain_quantiles_job, profiles.GAIN_PERCENTILES_BY_COUNTRY_SQL),
    (profiles.run_frequent_values_job, profiles.FREQUENT_TEXTS_SQL),
    (profiles.run_household_types_job, profiles.HOUSEHOLDS_BY_MAKEUP_SQL),
    (profiles.run_records_by_country_job, profiles.RECORDS_WITH_COUNTRY_SQL),
    (profiles.people_attribute_dependence, profiles.EXPLAINED_PEOPLE_BY_ATTRIBUTE_SET_SQL),
    (profiles.people_gain_frontier, profiles.PEOPLE_UNBEATEN_IN_AGE_AND_GAIN_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    return value


def _bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_its_sql(spark, tables, query, sql):
    folder, con = tables
    df = query(spark, folder)
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    assert _bag(df.collect()) == _bag(rel.fetchall())


def test_lines_to_records_keeps_every_data_line(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = q.run_lines_to_records(spark, folder)
    con = duckdb.connect()
    want = con.sql(
        f"SELECT line FROM read_parquet('{folder}/census_lines.parquet') "
        "WHERE NOT contains(line, 'workclass')"
    ).fetchall()
    assert sorted(r["value"] for r in got.collect()) == sorted(r[0] for r in want)
