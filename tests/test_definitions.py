"""Tests for every job against its SQL definition, using realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tillbook.catalog import JOBS, get_sql_definition

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_definition(job)]
# Single-stage jobs add no logic of their own, so they only need the edge-case dataset.
MAIN_JOBS = [
    name for name, job in JOBS.items() if not job.__module__.endswith(".stages")
]
CASES = [
    *(("realistic", name) for name in MAIN_JOBS if name in JOBS_WITH_SQL),
    *(("awkward", name) for name in JOBS_WITH_SQL),
    *(("empty", name) for name in MAIN_JOBS),
]


def check(job, spark, data_dir):
    result_df = job(spark, data_dir)
    if sql := get_sql_definition(job):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir, awkward_dir, empty_dir):
    """Yield a future per selected case. Cases run concurrently because a small job uses only one core.

    The edge-case dataset runs in a non-UTC time zone, with auto-broadcast disabled to mimic joins at scale.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    inputs = {
        "realistic": (spark, small_dir),
        "awkward": (no_broadcast_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (dataset, name): pool.submit(check, JOBS[name], *inputs[dataset])
            for dataset, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(outcomes, case):
    outcomes[case].result()
