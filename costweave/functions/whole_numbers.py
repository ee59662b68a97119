"""Convert integer-valued decimals between Arrow and NumPy for exact arithmetic in tasks."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INTEGER_DECIMAL_TYPE = pa.decimal128(28, 0)


def to_integers(values: pa.Array) -> np.ndarray:
    """Convert decimals to int64, or to Python ints if any would overflow. Nulls become 0."""
    values = values.fill_null(0)
    if (pc.max(pc.abs(values)).as_py() or 0) < 2**63:
        return values.cast(pa.int64()).to_numpy()
    return np.array([int(value) for value in values.to_pylist()], object)


def to_decimals(values: np.ndarray) -> pa.Array:
    """Convert NumPy or Python integers to an Arrow decimal(28, 0) array."""
    if values.dtype == object:
        return pa.array(values.tolist(), _INTEGER_DECIMAL_TYPE)
    return pa.array(values).cast(_INTEGER_DECIMAL_TYPE)
