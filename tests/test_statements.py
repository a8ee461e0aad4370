"""Test that every job with a reference SQL statement returns the same result as that statement."""

import pytest

from hearthstat.cli import jobs
from hearthstat.statements import has_sql_statement, load_sql_statement
from tests.comparing import assert_matches_sql, get_executed_plan, settings

parametrize_sql_jobs = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in jobs().items()
        if has_sql_statement(job)
    ],
)


@parametrize_sql_jobs
def test_matches_sql_on_sample_data(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, load_sql_statement(job))


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_using_large_data_code_paths(
    spark, awkward_dir, as_if_huge, job
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        result_df = job(spark, awkward_dir)
        assert_matches_sql(result_df, awkward_dir, load_sql_statement(job))
    assert "CartesianProduct" not in get_executed_plan(result_df)
    assert "BroadcastNestedLoopJoin" not in get_executed_plan(result_df)


@parametrize_sql_jobs
def test_matches_sql_on_empty_input(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, load_sql_statement(job))
