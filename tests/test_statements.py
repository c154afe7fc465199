"""Check that each job with a reference SQL statement returns exactly the same result as the SQL."""

import pytest

from stationlab.plans.catalog import JOBS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import SQL_STATEMENTS, assert_matches_sql, write_tables


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_dataset(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_with_shuffle_joins(spark, awkward, name):
    assert_matches_sql(JOBS[name](spark, awkward), awkward, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(JOBS[name](spark, empty), empty, SQL_STATEMENTS[name])
