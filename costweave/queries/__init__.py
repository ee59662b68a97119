"""Predefined reports. Each takes a SparkSession and a data folder and returns a DataFrame.

The folder contains the input tables as `<name>.parquet`. Reports only read tables and set
parameters; the logic lives in `operators` and `plans`. Where a report can be expressed in SQL, an
adjacent `.sql` file provides an independent implementation, and the tests compare the two.
"""
