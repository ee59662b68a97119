"""Hadoop FileSystem helpers that work on any file system configured in Spark.

Deletion is intentionally unsupported: the library treats the folders it is given as append-only.
"""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_paths(spark: SparkSession, *paths: str) -> tuple:
    """Return the first path's Hadoop FileSystem, followed by a Hadoop Path for each path."""
    hadoop_paths = list(map(_get_jvm_class(spark, "org.apache.hadoop.fs.Path"), paths))
    return (
        hadoop_paths[0].getFileSystem(spark._jsc.hadoopConfiguration()),
        *hadoop_paths,
    )


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    children = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(children):
        return []
    # Join the paths in the JVM, as "{folder/one,folder/two}", to fetch them in one Py4J call.
    joined = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        children
    )
    parent = children[0].toString().rpartition("/")[0]
    return sorted(f",{joined[1:-1]}".split(f",{parent}/")[1:])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every session."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the URI-encoded absolute path, as it appears in Spark's file metadata."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent folders as needed. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_paths(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising FileExistsError if the target exists."""
    fs, source_path, target_path = _resolve_hadoop_paths(spark, source, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")
