"""Check every deterministic job against its reference SQL or row-by-row implementation."""

import pytest

from roadledger.catalog import find_jobs
from roadledger.crosscheck import load_crosscheck_queries
from tests.support.compare import assert_same_rows, run_reference_sql


@pytest.mark.runs(*load_crosscheck_queries(), on=["tangled", "sample"])
def test_result_matches_reference_sql(run):
    assert_same_rows(run.rows, run_reference_sql(run.job, run.folder))


@pytest.mark.runs(*find_jobs(), on=["empty"])
def test_empty_input_produces_empty_result(run):
    if run.job == "publish_audience_extracts":
        assert [row.n_rows for row in run.rows] == [0] * 14
    else:
        assert run.rows == []
