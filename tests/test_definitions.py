"""Test that every job with a SQL definition returns the same rows as that query."""

import pytest

from tests.checks import assert_same_rows, connect_duckdb
from tollbook.definitions import build_definition_query, has_definition
from tollbook.jobs import get_all_jobs


@pytest.mark.parametrize("job", [job for job in get_all_jobs() if has_definition(job)])
@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_job_matches_sql_definition(job, data_dir, result):
    expected = connect_duckdb(data_dir).execute(build_definition_query(job))
    assert_same_rows(result, expected.fetchall())
    assert list(result[0].asDict()) == [column[0] for column in expected.description]


@pytest.mark.parametrize("job", list(get_all_jobs()))
@pytest.mark.parametrize("data", ["empty_data"])
def test_empty_input_returns_no_rows(result):
    assert result == []
