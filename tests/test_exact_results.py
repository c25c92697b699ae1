"""Compare each job with an exact result to its SQL or brute-force reference in four scenarios."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_rows_equal, collect_rows, create_large_table_session
from tests.expected import JOBS, get_expected_columns, compute_expected_rows

# Input fixture for each scenario. "split" forces the code paths for large, skewed input.
SCENARIOS = {
    "sample": "sample_tables",
    "awkward": "awkward_tables",
    "split": "awkward_tables",
    "empty": "empty_tables",
}
# Jobs without an exact expected result. Other modules test their documented guarantees.
TESTED_ELSEWHERE = {
    "run_harvests",
    "repair_broken_listings",
    "salvage_broken_listings",
    "review_sample",
    "approx_vote_quantiles",
    "approx_distinct_commenters",
    "approx_audience_overlap",
    "approx_heavy_commenters",
    "predict_answer_upvotes",
    "classify_card_topics",
    "segment_authors",
    "recommend_questions",
    "discover_answer_themes",
}
# Jobs that read files rather than tables.
FILE_READING_JOBS = {"seed_crawls_from_large_exports", "import_legacy_collections"}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a job on tiny tables leaves most cores idle."""

    def run_job(job_name, scenario, input_dir):
        session = (
            create_large_table_session(spark)
            if scenario == "split"
            else spark.newSession()
        )
        result_df = JOBS[job_name](session, input_dir)
        return result_df.dtypes, collect_rows(result_df)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["scenario"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(run_job, *case, request.getfixturevalue(SCENARIOS[case[1]]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [n for n in JOBS if n not in TESTED_ELSEWHERE | FILE_READING_JOBS]
)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_job_returns_expected_rows(request, results, name, scenario):
    expected = compute_expected_rows(name, request.getfixturevalue(SCENARIOS[scenario]))
    dtypes, actual = results[name, scenario].result()
    assert dtypes == get_expected_columns(name)
    assert_rows_equal(actual, expected, list(dict(dtypes)))
    if scenario == "awkward":
        assert expected, "the awkward tables should give every job something to do"


@pytest.mark.parametrize("name", sorted(TESTED_ELSEWHERE))
@pytest.mark.parametrize("scenario", ["awkward"])
def test_job_without_exact_result_returns_expected_schema(results, name, scenario):
    assert results[name, scenario].result()[0] == get_expected_columns(name)
