"""Tests that each job with a reference SQL query matches the result from DuckDB."""

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from steadydose.catalog import discover_jobs
from steadydose.session import session_settings
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_sql


def get_sql_statements() -> dict[str, str]:
    """Map job names to the matching SQL constant in each job's sibling ``_sql`` module."""
    statements = {}
    for name, job in discover_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            statements[name] = vars(
                importlib.import_module(f"{job.__module__}_sql")
            ).get(name.upper())
    return {name: statement for name, statement in statements.items() if statement}


@pytest.fixture(scope="module", params=["sample", "awkward_and_salted", "empty"])
def outcomes(request, spark, sample_dir, tmp_path_factory) -> dict[str, Future]:
    """Run each selected job and its reference SQL on one dataset, returning futures by job name.

    Jobs run concurrently because they spend most of their time waiting on small tables.
    """
    data_dir = sample_dir
    if request.param != "sample":
        data_dir = tmp_path_factory.mktemp(request.param)
        write_edge_case_tables(
            data_dir, seed=1, events=0 if request.param == "empty" else 900
        )

    def run_job_and_sql(name: str) -> tuple[pa.Table, pa.Table]:
        return discover_jobs()[name](spark, str(data_dir)).toArrow(), run_sql(
            data_dir, get_sql_statements()[name]
        )

    tests = (item for item in request.session.items if item.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
    conf = LARGE_DATA_CONF if request.param == "awkward_and_salted" else {}
    with session_settings(spark, conf), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job_and_sql, name) for name in selected_jobs}


@pytest.mark.parametrize("name", get_sql_statements())
def test_job_matches_reference_sql(outcomes, name):
    assert_same_rows(*outcomes[name].result())
