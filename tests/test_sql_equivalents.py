"""Test that each job with an SQL equivalent returns the same rows as that query in DuckDB."""

import re

import pytest

from firsttry.jobs import JOBS, get_equivalent_sql
from tests.support import assert_matches_sql, physical_plan

pytestmark = pytest.mark.parametrize(
    "job", [job for job in JOBS.values() if get_equivalent_sql(job)]
)


def test_matches_sql_on_sample_tables(spark, job, sample_tables):
    result = job(spark, sample_tables)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", physical_plan(result))
    assert_matches_sql(job, result, sample_tables)


def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, job, awkward_folder, as_if_large
):
    assert_matches_sql(job, job(spark, awkward_folder), awkward_folder)


def test_matches_sql_on_empty_tables(spark, job, empty_folder):
    assert_matches_sql(job, job(spark, empty_folder), empty_folder)
