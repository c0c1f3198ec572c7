"""Every job that has reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from fleetlens.plans.catalog import JOBS
from fleetlens.plans.sql import reference_sql
from tests.helpers import as_sorted_rows, duckdb_over

SQL = reference_sql()


def test_every_reference_sql_names_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    got = JOBS[name](spark, sf001)
    expected = duckdb_over(sf001).execute(SQL[name])
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert got.columns == exp_cols
    assert as_sorted_rows(got.collect()) == as_sorted_rows(exp_rows)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_tables(spark, data_root, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables in TEST_DATA_DIR")
    got = JOBS[name](spark, odd)
    exp_rows = duckdb_over(odd).execute(SQL[name]).fetchall()
    assert as_sorted_rows(got.collect()) == as_sorted_rows(exp_rows)
