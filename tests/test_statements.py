"""Tests comparing each job with its reference DuckDB SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from flowlens.operators.slicing import HOT_KEY_ROWS_SETTING
from flowlens.plans.statements import get_job_sql
from flowlens.registry import JOBS
from tests.support import assert_same_table, run_sql, get_sample_folder, write_source
from tests.unruly import generate_edge_case_tables

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.fixture(scope="module", params=["sample", "unruly", "empty"])
def source(request, spark, tmp_path_factory) -> Iterator[str]:
    if request.param == "sample":
        yield get_sample_folder("sf0.01")
    elif request.param == "empty":
        yield write_source(tmp_path_factory.mktemp("empty"))
    else:
        spark.conf.set(HOT_KEY_ROWS_SETTING, "2")
        yield write_source(
            tmp_path_factory.mktemp("unruly"), **generate_edge_case_tables(seed=2)
        )
        spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture(scope="module")
def results(request, spark, source) -> Iterator[dict[str, Future]]:
    """Yield a future for each selected job. Jobs run concurrently because a single job leaves most cores idle."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda job: job(spark, source).toArrow(), JOBS[name])
        for name in dict.fromkeys(job_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, source, results):
    assert_same_table(results[name].result(), run_sql(source, get_job_sql(JOBS[name])))
