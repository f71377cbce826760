"""Check that each job with a DuckDB reference query returns the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from rentyield.cli import get_jobs
from tests.support import assert_same_rows, query


def _find_sql_statement(job_name: str) -> str | None:
    module = f"{get_jobs()[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


STATEMENTS = {
    name: statement for name in get_jobs() if (statement := _find_sql_statement(name))
}


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir, request):
    """Run the selected tests' jobs concurrently, since no single job saturates the machine."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(get_jobs()[name], spark, odd_dir) for name in job_names
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, odd_dir, outcomes, name):
    expected = query(odd_dir, STATEMENTS[name])
    assert expected, "the tables should give the job something to return"
    assert_same_rows(outcomes[name].result(), expected)
    assert (
        not spark.sparkContext._jsc.getPersistentRDDs()
    ), "nothing may be left to live on executors"


@pytest.mark.parametrize(
    "name",
    [
        "zipcode_scorecard",
        "listing_price_history",
        "rent_to_value_asof",
        "price_drift",
        "nearest_comparables",
    ],
)
def test_job_matches_reference_sql_with_low_size_thresholds(
    spark, odd_dir, tight_limits, name
):
    assert_same_rows(get_jobs()[name](spark, odd_dir), query(odd_dir, STATEMENTS[name]))


@pytest.mark.parametrize(
    "name", ["investment_metrics", "top_zipcodes_break_even", "summarize_inputs"]
)
def test_job_matches_reference_sql_on_realistic_data(spark, sample_dir, name):
    assert_same_rows(
        get_jobs()[name](spark, sample_dir), query(sample_dir, STATEMENTS[name])
    )
