"""Compare each job with its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from sparkbi.registry import get_all_jobs
from sparkbi.statements import get_job_sql
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    NO_BROADCASTS,
    DataFolder,
    assert_matches_sql,
    executed_plans,
    spark_settings,
)

# The content audit needs delivered files as well as tables, so the export tests cover it.
JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if name != "fragment_content_audit"
}

CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}

SETTINGS = {
    "sample": CODEGEN_SETTINGS,
    # The edge-case run also exercises a time zone with DST and the code paths for very large inputs.
    "awkward": {
        **CODEGEN_SETTINGS,
        **NO_BROADCASTS,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sparkbi.rowsPerChunk": 3,
        "spark.sparkbi.requestsPerWave": 5,
    },
    "empty": {},
}


def check(spark, job, data_dir):
    result_df = job(spark, data_dir)
    if get_job_sql(job):
        assert_matches_sql(result_df, job, data_dir)
    else:
        result_df.toArrow()


@pytest.fixture(scope="module", params=SETTINGS)
def checks(request, spark, data_root, tmp_path_factory):
    """Yield futures that check the selected jobs on one dataset. They run concurrently because each uses few cores."""
    data_dir = str(data_root / "sf0.01")
    if request.param != "sample":
        folder = DataFolder(
            tmp_path_factory.mktemp(request.param), data_root / "sf0.001"
        )
        for name, rows in EDGE_CASE_TABLES.items():
            data_dir = folder.add(name, rows if request.param == "awkward" else [])
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
    }
    with spark_settings(spark, SETTINGS[request.param]), executed_plans(
        spark
    ) as plans, ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(check, spark, JOBS[name], data_dir)
            for name in sorted(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)
    # No executed plan may contain a nested loop join, Cartesian product or row-at-a-time Python UDF.
    assert [
        plan
        for plan in plans
        if re.search("NestedLoop|Cartesian|BatchEvalPython", plan)
    ] == []


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(checks, name):
    checks[name].result()


def test_only_exempt_jobs_lack_reference_sql():
    assert {name for name, job in JOBS.items() if not get_job_sql(job)} == {
        "approx_audience_counts",
        "approx_csv_overlap",
        "approx_delivery_latency",
        "approx_split_bounds",
        "delivery_rejection_model",
        "gzip_table_export",
        "run_configured_jobs",
        "saved_query_expression_cases",
        "saved_query_filter_expressions",
    }
