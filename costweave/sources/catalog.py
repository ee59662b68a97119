"""Expose Parquet folders and queries to SQL clients through the session catalog."""

from pyspark.sql import SparkSession

from costweave.sources.filesystem import qualify_path, escape_glob

DEFAULT_NAMESPACE = "costweave"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parquet_glob_sql(pattern: str, **options: str) -> str:
    """Return a SQL table reference for the Parquet files matching a glob pattern.

    Unlike with a catalog table, the file listing is refreshed on every query.
    """
    settings = ", ".join(
        f"{name} = {sql_string_literal(value)}" for name, value in options.items()
    )
    return f"parquet.{_quoted(pattern)}" + (f" WITH ({settings})" if settings else "")


def parquet_table_sql(spark: SparkSession, path: str) -> str:
    """Return a SQL table reference for the Parquet table at `path`."""
    return parquet_glob_sql(escape_glob(qualify_path(spark, path)))


def full_name(namespace: str, *names: str) -> str:
    """Return the quoted, qualified SQL identifier of a namespace or an object in it."""
    return ".".join(map(_quoted, [*namespace.split("."), *names]))


def publish_view(spark: SparkSession, namespace: str, view: str, query: str) -> str:
    """Create or replace a view, creating its namespace if needed, and return its qualified name."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {full_name(namespace)}")
    spark.sql(f"CREATE OR REPLACE VIEW {full_name(namespace, view)} AS {query}")
    return full_name(namespace, view)
