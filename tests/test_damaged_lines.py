"""Differential fuzz tests comparing Spark's line validation with Python's JSON parser.

Thousands of synthetic corrupt lines are generated by truncating and mutating a valid record.
"""

import json
import random

import pytest
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from costweave.operators.validation import export_schema_drift, parse_export_lines
from costweave.schema import BILLING_SCHEMA
from tests.support import as_json, at, make_credits, line, rows, table, make_tags

FUZZ_VALUES = [
    None,
    True,
    1,
    2.5,
    "",
    "text",
    '{"a": 1}',
    [],
    [1],
    [{}],
    [[]],
    {},
    {"a": [{}]},
]


def inject_fuzz_value(value, rng: random.Random):
    if not isinstance(value, dict | list) or not value or rng.random() < 0.2:
        return rng.choice(FUZZ_VALUES)
    mutated = value.copy()
    key = rng.choice(list(value) if isinstance(value, dict) else range(len(value)))
    mutated[key] = inject_fuzz_value(value[key], rng)
    return mutated


def generate_corrupt_lines(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    record = line(
        labels=make_tags(("a", 'x"y'), ("b", None)),
        credits=make_credits(-1.5, 2),
        extra=[{}],
    )
    record = {
        name: value for name, value in record.items() if not name.endswith("_time")
    }
    valid_json = as_json(record)
    texts = {valid_json[:end] for end in range(1, len(valid_json) + 1)}
    for _ in range(count):
        text = json.dumps(inject_fuzz_value(record, rng))
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice('{}[]",:\\ 0')
                + text[offset + rng.randrange(3) :]
            )
        texts.add(text)
    return sorted(filter(str.strip, texts))


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def matches_data_type(value, data_type: DataType) -> bool:
    if value is None:
        return True
    if isinstance(data_type, StructType):
        fields = data_type.fields
        return isinstance(value, dict) and all(
            matches_data_type(value.get(f.name), f.dataType) for f in fields
        )
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            matches_data_type(v, data_type.elementType) for v in value
        )
    return type(value) in (int, float) or not isinstance(data_type, DoubleType)


def get_expected_rejection_reason(text: str) -> str | None:
    if (record := parse_json_object(text)) is None:
        return "not_an_object"
    return None if matches_data_type(record, BILLING_SCHEMA) else "wrong_value"


def find_unknown_fields(text: str) -> list[str]:
    field_paths = []
    for name, value in (parse_json_object(text) or {}).items():
        if name not in BILLING_SCHEMA.names:
            field_paths.append(name)
        elif (
            isinstance(field_type := BILLING_SCHEMA[name].dataType, StructType)
            and type(value) is dict
        ):
            field_paths += [
                f"{name}.{key}" for key in value if key not in field_type.names
            ]
    return field_paths


@pytest.fixture(scope="module")
def texts():
    return generate_corrupt_lines(5_000, seed=4)


@pytest.fixture(scope="module")
def files(spark, texts):
    single_line_files = [
        {"file_name": text, "arrived_at": at(0), "raw_line": text} for text in texts
    ]
    return table(spark, "export_files", single_line_files).repartition(4)


def test_rejection_reasons_match_python_parser(files, texts):
    actual = dict(rows(parse_export_lines(files), "raw_line", "reason"))
    assert actual == {text: get_expected_rejection_reason(text) for text in texts}
    assert set(actual.values()) == {None, "not_an_object", "wrong_value"}


def test_unknown_fields_match_python_parser(files, texts):
    expected = sorted(path for text in texts for path in find_unknown_fields(text))
    actual = rows(export_schema_drift(files), "field_path", "line_count")
    assert [path for path, count in actual for _ in range(count)] == expected
