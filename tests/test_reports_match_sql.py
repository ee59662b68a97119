"""Tests that each report with a SQL specification returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from costweave.cli import available_reports
from costweave.queries.specification import (
    load_specification_sql,
    list_reports_with_sql,
)
from tests.support import assert_tables_equal, run_sql

REPORTS_WITH_SQL_SPEC = {
    name: report
    for name, report in available_reports().items()
    if name in list_reports_with_sql(report.__module__)
}


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected reports concurrently, since a single report leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    report_names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_report(name: str):
        return REPORTS_WITH_SQL_SPEC[name](spark, folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_report, name) for name in report_names}


@pytest.mark.parametrize("name", REPORTS_WITH_SQL_SPEC)
def test_report_matches_sql_spec(results, folder, name):
    expected = run_sql(
        folder, load_specification_sql(REPORTS_WITH_SQL_SPEC[name].__module__, name)
    )
    assert expected.num_rows > 0
    assert_tables_equal(results[name].result(), expected)
