"""Tests that every job with an exact SQL equivalent returns the same rows as its reference query."""

import pytest

from ripplewatch.cli import discover_jobs
from ripplewatch.plans import sql
from ripplewatch.schema import TABLE_SCHEMAS
from tests.helpers import SqlResults, assert_same_rows, prefetch_results, write_table
from tests.rough_data import copy_models

parametrize_jobs = pytest.mark.parametrize("job", sql.names())


def _make_job_checker(request, session, data_dir):
    expected = SqlResults(data_dir)
    for futures in prefetch_results(
        request, "job", lambda job: discover_jobs()[job](session, data_dir).toArrow()
    ):
        yield lambda job: assert_same_rows(futures[job].result(), expected[job])


@pytest.fixture(scope="module")
def check_on_sample_data(request, spark, small_dir):
    yield from _make_job_checker(request, spark, small_dir)


@pytest.fixture(scope="module")
def check_on_rough_data(request, cramped, rough_dir):
    yield from _make_job_checker(request, cramped, rough_dir)


@pytest.fixture(scope="module")
def check_on_empty_tables(request, spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        if not name.startswith("model_"):
            write_table(data_dir, name, [])
    copy_models(small_dir, data_dir)
    yield from _make_job_checker(request, spark, str(data_dir))


def test_reference_query_is_self_contained(rough_dir):
    standalone = SqlResults(rough_dir).connection.sql(sql.build_query("fault_episodes"))
    assert_same_rows(
        standalone.to_arrow_table(), SqlResults(rough_dir)["fault_episodes"]
    )
