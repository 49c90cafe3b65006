"""Tests that each job with a SQL equivalent returns the same rows and types as that SQL on every kind of input."""

import pytest

from tallyproof.jobs import find_jobs
from tallyproof.plain_sql import load_job_sql
from tallyproof.session import temporary_settings
from tests.support.compare import assert_matches_sql

JOBS = find_jobs()
STATEMENTS = load_job_sql()

pytestmark = pytest.mark.parametrize("name", STATEMENTS)


def test_realistic_tables(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), small_dir, STATEMENTS[name])


def test_edge_case_tables(spark, hostile_dir, name):
    assert_matches_sql(JOBS[name](spark, hostile_dir), hostile_dir, STATEMENTS[name])


def test_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, STATEMENTS[name])


def test_large_scale_plans_with_non_default_session_config(
    spark, hostile_dir, large_scale_plans, name
):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with temporary_settings(spark, conf_overrides):
        assert_matches_sql(
            JOBS[name](spark, hostile_dir), hostile_dir, STATEMENTS[name]
        )
