"""Wildcard SQL queries over all current and future export tables that share a name prefix."""

import re
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from costweave.functions.dates import SECONDS_PER_DAY
from costweave.schema import BILLING_COLUMNS, BILLING_SCHEMA
from costweave.sources.batch_tables import open_table
from costweave.sources.catalog import (
    parquet_glob_sql,
    parquet_table_sql,
    sql_string_literal,
)
from costweave.sources.filesystem import (
    qualify_path,
    child_names,
    escape_glob,
    uri_path,
    write_file,
)
from costweave.sources.tables import list_matching_tables
from costweave.sources.workspace import WAREHOUSE_SETTING

# Parquet's standard name for a schema-only metadata file.
_SCHEMA_FILE = "_common_metadata"
_FILE_SYSTEM_AND_PATH = re.compile(r"([^:]+:(?://[^/]*)?/)(.*)", re.DOTALL)
_COLUMNS = ", ".join(BILLING_COLUMNS)
_UTC_DAY = f"date_from_unix_date(int(floor(unix_seconds(usage_start_time) / {SECONDS_PER_DAY})))"


def export_family_sql(spark: SparkSession, prefix: str, namespace: str) -> str:
    """Build a query for the line items of all exports matching `prefix`, with `usage_date`.

    The prefix is resolved at query time, so new tables are picked up automatically. The declared
    schema is applied, so a table may be empty or have missing columns. Existing date-partitioned
    tables are read by their own paths instead, so that date filters can prune partitions.
    """
    partitioned = {
        path: _partitioned_table_sql(spark, path, namespace)
        for path in list_matching_tables(spark, prefix)
    }
    partitioned = {path: source for path, source in partitioned.items() if source}
    exclusion_filters = [
        f"NOT contains(_metadata.file_path, {sql_string_literal(uri_path(spark, path) + '/')})"
        for path in partitioned
    ]
    queries = [
        f"SELECT {_COLUMNS}, {_UTC_DAY} AS usage_date FROM {_all_files_sql(spark, prefix, namespace)}"
        f" WHERE {' AND '.join(exclusion_filters) or 'true'}",
        *(
            f"SELECT {_COLUMNS}, date(usage_date) FROM {source}"
            for source in partitioned.values()
        ),
    ]
    return " UNION ALL ".join(queries)


def _partitioned_table_sql(
    spark: SparkSession, path: str, namespace: str
) -> str | None:
    """Return a SQL reference for a date-partitioned table with the full schema, otherwise None."""
    if table := open_table(spark, path):
        name = re.sub(
            "[^a-z0-9_]", lambda match: f"_{ord(match[0]):x}_", path.rpartition("/")[2]
        )
        return table.publish(namespace, f"lines_of_{name}")
    if "usage_date" not in spark.read.schema(BILLING_SCHEMA).parquet(path).columns:
        return None
    dtypes = dict(spark.read.parquet(path).dtypes)
    has_full_schema = all(
        dtypes.get(f.name) == f.dataType.simpleString() for f in BILLING_SCHEMA
    )
    return parquet_table_sql(spark, path) if has_full_schema else None


def _all_files_sql(spark: SparkSession, prefix: str, namespace: str) -> str:
    """Return a SQL reference for all files under the prefix plus a schema-only metadata file.

    The metadata file is stored in the warehouse, or next to the exports if they are on a different
    file system.
    """
    folder, slash, name_prefix = prefix.rpartition("/")
    root, folder = _FILE_SYSTEM_AND_PATH.match(
        qualify_path(spark, folder + slash or ".")
    ).groups()
    warehouse = _FILE_SYSTEM_AND_PATH.match(
        qualify_path(spark, spark.conf.get(WAREHOUSE_SETTING))
    )
    base_dir = warehouse[2] if warehouse[1] == root else folder
    schema_dir = f"{base_dir}/_schemas/{quote(namespace, safe='')}".lstrip("/")
    if _SCHEMA_FILE not in child_names(spark, root + schema_dir):
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_schema(BILLING_SCHEMA).empty_table(), buffer)
        write_file(
            spark, f"{root}{schema_dir}/{_SCHEMA_FILE}", buffer.getvalue().to_pybytes()
        )
    # Escape twice: Hadoop strips one level when it expands glob alternatives containing slashes.
    paths = (schema_dir, f"{folder}/{name_prefix}".lstrip("/"))
    alternatives = ",".join(escape_glob(escape_glob(path)) for path in paths)
    return parquet_glob_sql(f"{root}{{{alternatives}*}}", recursiveFileLookup="true")
