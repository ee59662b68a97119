"""Tests for parsing and evaluating JSON dashboard requests."""

import pytest

from costweave.operators.costs import daily_cost_by_service
from costweave.operators.requests import compute_request_panels, parse_requests
from tests.support import billing, line, on, rows, make_daily_lines


@pytest.mark.parametrize(
    "text",
    [
        '{"a": {"service": ["s"]}}',
        '{"a": {"services": "s"}}',
        '{"a": {"projects": [null]}}',
        '{"a": {"first_date": "2024-02-30"}}',
        '{"a": {"last_date": null}}',
        '{"a": []}',
        "[]",
        "{",
    ],
)
def test_parse_requests_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        parse_requests(text)


def test_filtered_request_preserves_anomaly_flags_from_full_history(spark):
    lines = [
        *make_daily_lines(10, 30),
        line(1, 10, "q"),
        line(1, 5, None),
        line(None, 5, "q"),
    ]
    requests_json = """{"second": {"first_date": "2024-01-02", "projects": ["p", "q"]},
               "nothing": {"currencies": []}}"""
    daily_df = daily_cost_by_service(billing(spark, lines))
    columns = (
        "panel",
        "project_id",
        "usage_date",
        "net_cost",
        "share_pct",
        "anomaly_count",
    )
    assert rows(
        compute_request_panels(daily_df, parse_requests(requests_json)), *columns
    ) == [
        ("kpi", None, None, 40, 100, 1),
        ("project", "p", None, 30, 75, 1),
        ("project", "q", None, 10, 25, 0),
        ("trend", None, on(1), 40, 100, 1),
    ]
    assert compute_request_panels(daily_df, []).count() == 0
