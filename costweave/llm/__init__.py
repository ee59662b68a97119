"""Prepare text corpora for language model training: filter, deduplicate, mix, pack and store.

Spark partitions and shuffles the data; tasks process it in Arrow batches with NumPy. Unless
documented otherwise, operators treat null text as an empty string, and their output columns
replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
