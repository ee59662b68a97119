"""A small synthetic test dataset with a high rate of edge cases.

Covers nulls at every nesting level, duplicates, amounts on rounding ties and thresholds, long gaps,
very late data, malformed files and a cycle in the cost center hierarchy. The data is skewed: one
project has more than a third of the lines.
"""

import random
from datetime import timedelta
from pathlib import Path

from tests.support import as_json, at, make_credits, line, on, make_tags, write_table

PROJECTS = ["big", "big", "big", "small", "Small", "", None]
SERVICES = ["Compute Pool", "Compute Pool", "Ünï ☁", None]
SKUS = ["a", "b", "c", "d", None]
CURRENCIES = ["USD"] * 8 + ["EUR", None]
CENTERS = [
    "top",
    "mid",
    "leaf",
    "loop-a",
    "loop-b",
    "stray",
    "unallocated",
    "",
    "😀",
    "￮",
]
ENVIRONMENTS = [
    "production",
    "staging",
    "development",
    "Production",
    "unallocated",
    "",
    None,
]
COSTS = [
    0.0,
    0.00005,
    0.00015,
    5.0,
    10.0,
    10.00005,
    20.0,
    20.0005,
    40.0,
    300.123456,
    -25.5,
    None,
]
DAYS = range(-10, 80)


def _random_labels(rng: random.Random) -> list[dict | None]:
    choices = [
        *[
            (key, rng.choice(ENVIRONMENTS))
            for key in ("env", "env", "environment", " Env")
        ],
        *[(key, rng.choice([*CENTERS, None])) for key in ("cc", "cost_center", "CC ")],
        ("managed_by", rng.choice(["robot", "manual"])),
        ("instance", f"i-{rng.randrange(30)}"),
        ("app", 'a "quoted", \\ value=\n '),
        (None, "no key"),
    ]
    return rng.choices([*make_tags(*choices), None], k=rng.randrange(6))


def _line(rng: random.Random) -> dict:
    start = at(
        rng.choice(DAYS), hours=rng.choice([0, 6, 23]), microseconds=rng.choice([0, -1])
    )
    record = line(
        0, rng.choice(COSTS), None, rng.choice(SERVICES), rng.choice(SKUS)
    ) | {
        "billing_account_id": rng.choice(["one", "two"]),
        "usage_start_time": start,
        "usage_end_time": start
        + timedelta(hours=rng.choice([-1, 0, 1, 5, 24, 31 * 24])),
        "project": {
            "id": rng.choice(PROJECTS),
            "name": rng.choice(["Name"] * 8 + ["Other", None]),
            "labels": rng.choice([None, _random_labels(rng)]),
        },
        "labels": _random_labels(rng),
        "currency": rng.choice(CURRENCIES),
        "usage": {
            "amount": rng.choice([0.0, 0.5, 3.0, 4e12, None]),
            "unit": rng.choice("uv"),
        },
        "credits": rng.choices(
            [*make_credits(-5.0, -0.00005, None), *make_credits(2.5, kind=None), None],
            k=rng.choice([0, 0, 0, 1, 3]),
        ),
        "export_time": start
        + timedelta(hours=rng.choice([-30, 2, 2, 12, 35, 36, 100, 1500])),
        "cost_type": rng.choice(["regular", "regular", "tax"]),
    }
    return {
        name: None if rng.random() < 0.03 else value for name, value in record.items()
    }


def _random_lines(rng: random.Random, count: int) -> list[dict]:
    lines = [_line(rng) for _ in range(count)]
    reexported = [
        record | {"export_time": at(85)} for record in rng.sample(lines, count // 20)
    ]
    return [*lines, *rng.sample(lines, count // 20), *reexported]


def _steady_cost_lines() -> list[dict]:
    """Build lines for a development SKU whose cost rises exactly 1%, just over 1%, then sharply."""
    costs = [100.0] * 10 + [101.0] * 10 + [102.02] * 15 + [300.0] * 20
    return [
        line(d, c, "steady", labels=make_tags(("env", "development")))
        for d, c in enumerate(costs)
    ]


def _random_export_files(rng: random.Random) -> list[dict]:
    malformed_lines = {
        2: ['{"cost": 1', "[]", "7", '{"cost": 1} {"cost": 2}'],
        5: [
            '{"cost": "1", "extra": 1}',
            '{"project": "{\\"x\\": 1}", "sku": {"Id": null}}',
        ],
    }
    names = ["a.jsonl", "_hidden", "bad one", "dir/b+c %20*.gz", "ü.jsonl", "bad two"]
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "arrived_at": at(index),
            "raw_line": as_json(record),
        }
        for index, name in enumerate(names)
        for line_no, record in enumerate(
            [
                *_random_lines(rng, 60),
                "",
                " \t",
                "{}",
                '{"usage": {"x": {}}}',
                *malformed_lines.get(index, []),
            ],
            1,
        )
    ]


def _random_flat_cost(rng: random.Random) -> dict:
    return {
        "usage_start_time": rng.choice([at(69), at(0, microseconds=-1), None]),
        "project_id": rng.choice(PROJECTS),
        "sku_id": rng.choice(SKUS),
        "cost": rng.choice(COSTS),
        "credit_amount": rng.choice([-1.5, 0.0, None]),
        "unit": rng.choice(["u", None]),
        "environment": rng.choice(ENVIRONMENTS),
        "cost_center": rng.choice([*CENTERS, None]),
        "managed_by": rng.choice(["robot", "", None]),
    }


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    billing_lines = [*_random_lines(rng, 1500), *_steady_cost_lines()]
    parents = {
        "top": None,
        "mid": "top",
        "leaf": "mid",
        "stray": "unlisted",
        "": "loop-a",
    }
    parents |= {"loop-a": "loop-b", "loop-b": "loop-a", "😀": "😀"}
    tables = {
        "billing_export": billing_lines,
        "billing_export_b": [*_random_lines(rng, 100), *rng.sample(billing_lines, 30)],
        "export_files": _random_export_files(rng),
        "flat_costs": [_random_flat_cost(rng) for _ in range(80)],
        "projects": [
            {"project_id": "big", "environment": "production", "cost_center": "leaf"},
            {
                "project_id": "small",
                "environment": "staging",
                "cost_center": "unallocated",
            },
            {"project_id": "", "environment": "Production", "cost_center": ""},
            {"project_id": "steady", "environment": "development"},
            {"project_id": "idle"},
        ],
        "sku_rates": [
            {"sku_id": "a", "service_id": "id-Compute Pool", "base_cost": 0.00025},
            {"sku_id": "b", "service_id": "id-Compute Pool", "base_cost": 12.3455},
            {"sku_id": "c"},
            {
                "sku_id": "e",
                "service_description": "Compute Pool",
                "base_cost": 20.0005,
            },
        ],
        "alert_log": [
            {
                "delivery_id": i,
                "run_ts": at(rng.choice(DAYS), hours=1),
                "usage_date": rng.choice([*map(on, range(20)), None]),
                "project_id": rng.choice(PROJECTS),
                "service_description": rng.choice(SERVICES),
                "http_status": rng.choice([200, 204, 500, None]),
            }
            for i in range(300)
        ],
        "budgets": [
            {
                "budget_id": i,
                "project_id": rng.choice(["big", "small", "", "idle"]),
                "budget_month": on(rng.choice([*DAYS, 200])).replace(day=1),
                "currency": rng.choice(["USD", "EUR"]),
                "amount": rng.choice([40.0, 200.0, 3000.5, 0.0, None]),
                "set_at": at(rng.randrange(2)),
            }
            for i in range(70)
        ],
        "cost_centers": [
            {"cost_center": c, "parent_cost_center": p} for c, p in parents.items()
        ],
        "exchange_rates": [
            {
                "currency": rng.choice(["EUR", "EUR", "USD"]),
                "rate_date": on(rng.randrange(5, 50, 6)),
                "usd_per_unit": rng.choice([1.5, 1.000005, 0.0, -1.0, None]),
                "published_at": at(rng.randrange(2)),
            }
            for _ in range(50)
        ],
        "commitments": [
            {
                "commitment_id": i,
                "billing_account_id": rng.choice(billing_lines)["billing_account_id"],
                "sku_id": rng.choice(["a", "b", None]),
                "currency": rng.choice(["USD", "USD", "usd", None]),
                "start_date": rng.choice([*map(on, DAYS), None]),
                "end_date": rng.choice([*map(on, DAYS), None]),
                "daily_amount": rng.choice([5.0, 20.000001, 0.0, -3.0, None]),
                "discount": rng.choice([0.25, 0.5001, 0.9, 1.0, -0.1, None]),
            }
            for i in range(60)
        ],
    }
    for name, table_records in tables.items():
        write_table(folder, name, table_records)
