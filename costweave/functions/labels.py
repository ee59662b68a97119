"""Lookups in arrays of key-value labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from costweave.functions.columns import ColumnOrName, to_column

# Label keys used for cost allocation, and default values for lines without them.
ENVIRONMENT_KEYS = ("env", "environment")
COST_CENTER_KEYS = ("cost_center", "cc")
MANAGED_BY_KEYS = ("managed_by",)
UNALLOCATED = "unallocated"
MANUAL = "manual"


def label_value(
    labels: ColumnOrName, keys: Sequence[str], default: str | None = None
) -> Column:
    """Return the value of the first label matching any of `keys`.

    The keys are aliases with equal priority. Fall back to `default` if no label matches or the
    first match has a null value.
    """
    # Avoid higher-order functions, which do not support codegen, and `nullif`, which adds a
    # projection that prevents nested column pruning in the scan.
    label_keys = to_column(labels).getField("key")
    positions = [F.array_position(label_keys, key) for key in keys]
    match_positions = [F.when(position > 0, position) for position in positions]
    first_position = (
        F.least(*match_positions) if len(match_positions) > 1 else match_positions[0]
    )
    value = F.try_element_at(labels, first_position.cast("int")).getField("value")
    return value if default is None else F.coalesce(value, F.lit(default))


def resolve_environment(labels: ColumnOrName = "labels") -> Column:
    """Return the environment a billing line is charged to."""
    return label_value(labels, ENVIRONMENT_KEYS, UNALLOCATED)


def resolve_cost_center(labels: ColumnOrName = "labels") -> Column:
    """Return the cost center a billing line is charged to."""
    return label_value(labels, COST_CENTER_KEYS, UNALLOCATED)


def resolve_managed_by(labels: ColumnOrName = "labels") -> Column:
    """Return the tool that manages a billing line's resource."""
    return label_value(labels, MANAGED_BY_KEYS, MANUAL)


def pack_labels(**values: Column) -> Column:
    """Build a label array from the non-null values, preserving argument order."""
    entries = [
        F.when(
            value.isNotNull(), F.struct(F.lit(key).alias("key"), value.alias("value"))
        )
        for key, value in values.items()
    ]
    return F.array_compact(F.array(*entries))


def labels_text(labels: ColumnOrName) -> Column:
    """Format labels as `key=value,key=value` for display, rendering null fields as empty strings."""
    pairs = F.transform(
        labels, lambda label: F.concat_ws("", label.key, F.lit("="), label.value)
    )
    return F.array_join(pairs, ",")
