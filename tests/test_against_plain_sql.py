"""Every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelpulse import plain_sql
from reelpulse.registry import discover_jobs
from tests.support import assert_same_rows, run_reference_sql

JOBS = discover_jobs()

# Jobs with a column that SQL cannot reproduce, mapped to (query for the other columns, excluded column).
PARTIAL_SQL_REFERENCES = {
    "build_insights_document": ("insights_figures", "generated_at"),
    "stream_daily_refresh": ("insights_figures", "generated_at"),
    "briefing_prompt_inputs": ("briefing_prompt_texts", "prompt"),
    "compact_snapshot_journal": ("journal_rows", "day_files"),
}
# Jobs whose results depend on the order of floating-point operations. All others match bit for bit.
INEXACT_JOBS = {"engagement_outlier", "view_curve_fit"}

JOBS_WITH_REFERENCE_SQL = [
    name for name in JOBS if name in plain_sql.names() or name in PARTIAL_SQL_REFERENCES
]


def check(spark, name, data_dir):
    query_name, *excluded_columns = PARTIAL_SQL_REFERENCES.get(name, (name,))
    result_df = JOBS[name](spark, data_dir).drop(*excluded_columns)
    assert_same_rows(
        result_df,
        run_reference_sql(query_name, data_dir),
        tolerance=1e-9 if name in INEXACT_JOBS else 0.0,
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, since one job leaves most cores idle on tables this small."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir}
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(
            check,
            spark,
            item.callspec.params["name"],
            data_dirs[item.callspec.params["tables"]],
        )
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node].result()
