"""Parse JSON dashboard requests and evaluate them all in one pass over the daily costs."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.functions.money import percentage
from costweave.functions.spikes import DEFAULT_RULE, SpikeRule
from costweave.operators.anomalies import score_series
from costweave.operators.dashboard import matches_filters
from costweave.operators.joins import join_null_safe

# Maps each list filter in a request to the column it applies to.
DIMENSIONS = {
    "services": "service_description",
    "projects": "project_id",
    "currencies": "currency",
}
PANEL_KEYS = {
    "kpi": (),
    "project": ("project_id",),
    "trend": ("usage_date", "service_description"),
}
_DATE_FIELDS = ("first_date", "last_date")
_AMOUNT_COLUMNS = ("total_gross_cost", "total_credits", "net_cost")


@dataclass(frozen=True)
class DashboardRequest:
    """A named filter on the daily costs: an inclusive date range and allowed values per column."""

    name: str
    first_date: date | None
    last_date: date | None
    members: dict[str, list[str]]


def parse_requests(text: str) -> list[DashboardRequest]:
    """Parse JSON such as `{"europe": {"currencies": ["EUR"], "first_date": "2024-01-01"}}`.

    Unknown or malformed filters raise `ValueError`, so a typo never silently drops a filter.
    """
    payload = json.loads(text)
    if not isinstance(payload, dict) or not all(
        isinstance(value, dict) for value in payload.values()
    ):
        raise ValueError("Requests must be a JSON object with an object for each name")
    return [_parse_request(name, conditions) for name, conditions in payload.items()]


def _parse_request(name: str, conditions: dict) -> DashboardRequest:
    if unknown := conditions.keys() - {*_DATE_FIELDS, *DIMENSIONS}:
        raise ValueError(
            f"Request {name!r} has unknown conditions: {', '.join(sorted(unknown))}"
        )
    filters = {
        column: conditions[key]
        for key, column in DIMENSIONS.items()
        if key in conditions
    }
    for values in filters.values():
        if not isinstance(values, list) or not all(
            isinstance(value, str) for value in values
        ):
            raise ValueError(
                f"Request {name!r} needs a list of texts in place of {values!r}"
            )
    dates = {
        key: date.fromisoformat(str(conditions[key]))
        for key in conditions.keys() & _DATE_FIELDS
    }
    return DashboardRequest(name, *map(dates.get, _DATE_FIELDS), filters)


def compute_request_panels(
    daily: DataFrame,
    requests: Sequence[DashboardRequest],
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute the KPI, project share and service trend panels per request, with anomaly counts.

    Rows are scored before filtering, so the first days of a request keep their lookback history.
    """
    request_matches = [
        F.when(matches_filters(req.first_date, req.last_date, **req.members), req.name)
        for req in requests
    ]
    request_name = F.explode(
        F.array_compact(F.array(*request_matches).cast("array<string>"))
    )
    request_keys = ("request", "currency")
    dimensions = (*PANEL_KEYS["project"], *PANEL_KEYS["trend"])
    panel = (
        F.when(F.grouping("project_id") == 0, "project")
        .when(F.grouping("usage_date") == 0, "trend")
        .otherwise("kpi")
    )
    matched = score_series(daily, rule).withColumn("request", request_name)
    grouping_sets = [[*request_keys, *keys] for keys in PANEL_KEYS.values()]
    panels = matched.groupingSets(grouping_sets, *request_keys, *dimensions).agg(
        panel.alias("panel"),
        *[F.sum(name).alias(name) for name in _AMOUNT_COLUMNS],
        F.count_if("is_anomaly").alias("anomaly_count"),
    )
    request_totals = matched.groupBy(*request_keys).agg(F.sum("net_cost").alias("bill"))
    return join_null_safe(panels, request_totals, request_keys).select(
        *request_keys,
        "panel",
        *dimensions,
        *_AMOUNT_COLUMNS,
        percentage("net_cost", "bill").alias("share_pct"),
        "anomaly_count",
    )
