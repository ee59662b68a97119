"""Direct binary file I/O from Spark tasks, on any filesystem supported by Arrow."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from costweave.sources.filesystem import qualify_path, child_names, make_folder


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raise if it is not empty."""
    if child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a fully qualified path for reading."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def publish_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it so readers never see a partial file.

    Task retries are idempotent: they publish the same content under the same name.
    """
    fs, fs_path = _resolve_filesystem(folder)
    temp_path = f"{fs_path}/_pending-{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        yield output
    fs.move(temp_path, f"{fs_path}/{name}")
