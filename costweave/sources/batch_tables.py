"""Parquet tables with atomic, idempotent batch writes, so retries never duplicate or lose rows.

Each batch is written to a hidden staging folder and committed by renaming it to
`batch=<number>_<key>`. The key identifies the run, delivery or micro-batch, so a retry can skip
committed work. Nothing is overwritten or deleted, and readers never see a partial batch. As with
Spark's default output committer, the file system must support atomic folder renames. A table
supports only one writer at a time.

Each batch of a partitioned table stores an index mapping every partition to its folders as of that
commit, so readers load the latest index instead of replaying the history. Rewritten partitions are
stored in the hidden `_versions` folder, so a plain Parquet reader does not double-count them.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costweave.session import run_concurrently
from costweave.sources.catalog import parquet_glob_sql, publish_view
from costweave.sources.filesystem import (
    qualify_path,
    child_names,
    escape_glob,
    make_folder,
    read_file,
    rename,
    write_file,
)
from costweave.sources.workspace import cached

Partition = date | None
Index = dict[Partition, list[str]]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_INDEX_FILE = "_index.json"
_VERSIONS_FOLDER = "_versions"
_MAX_CONCURRENT_MERGES = 64


def write_partitioned(
    rows: DataFrame, folder: str, column: str, rebalance: bool = True
) -> None:
    """Append rows to a Parquet folder partitioned by `column`.

    Rebalancing writes each small partition as a single file and splits large partitions across
    multiple tasks.
    """
    output_df = rows.hint("rebalance", column) if rebalance else rows
    output_df.write.mode("append").partitionBy(column).parquet(folder)


def _partition_name(day: Partition) -> str:
    return _NULL_PARTITION if day is None else day.isoformat()


def _parse_partition(name: str) -> Partition:
    return None if name == _NULL_PARTITION else date.fromisoformat(name)


@dataclass(frozen=True)
class BatchFolder:
    """A folder of atomically committed batches."""

    spark: SparkSession
    path: str

    def batches(self) -> list[str]:
        """Return the folder names of the committed batches, oldest first."""
        return [
            name
            for name in child_names(self.spark, self.path)
            if name.startswith("batch=")
        ]

    def folders_by_key(self) -> dict[str, str]:
        """Map each committed batch's key to its path, oldest first."""
        return {
            unquote(name.partition("_")[2]): f"{self.path}/{name}"
            for name in self.batches()
        }

    def latest(self) -> str | None:
        """Return the path of the latest batch, or None if there are no batches."""
        return next(reversed(self.folders_by_key().values()), None)

    def has(self, key: str) -> bool:
        """Return whether a batch with this key is committed."""
        return key in self.folders_by_key()

    @contextmanager
    def new_batch(self, key: str) -> Iterator[str]:
        """Yield a hidden staging folder and commit it if the block exits without an error."""
        batch_name = self._next_name(key)
        staging_folder = f"{self.path}/_pending-{uuid4().hex}"
        yield staging_folder
        if self._next_name(key) != batch_name:
            raise RuntimeError(f"Another job wrote to {self.path} during batch {key!r}")
        rename(self.spark, staging_folder, f"{self.path}/{batch_name}")

    def _next_name(self, key: str) -> str:
        return f"batch={len(self.batches()):09d}_{quote(key, safe='')}"


@dataclass(frozen=True)
class BatchTable(BatchFolder):
    """A table whose batches append rows or replace partitions.

    Spark's Parquet reader sees only the appended rows. Use `read` or a published view to get the
    current snapshot.
    """

    schema: StructType
    date_partition: str | None = None

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. A table with no batches is empty."""
        if self.date_partition is None:
            return self._read({self.path: ["batch=*"]} if self.batches() else {})
        index = self._index()
        selected_partitions = index if partitions is None else index.keys() & partitions
        return self._read(
            self._patterns({day: index[day] for day in selected_partitions})
        )

    def read_batch(self, key: str) -> DataFrame:
        """Read the rows written by one batch. The result is empty if it is not committed."""
        if (folder := self.folders_by_key().get(key)) is None:
            return self._read({})
        batch_name = folder.rpartition("/")[2]
        if self.date_partition is None:
            return self._read({self.path: [batch_name]})
        prefixes = (batch_name, f"{_VERSIONS_FOLDER}/{batch_name.partition('_')[0]}_")
        latest = {day: folders[-1] for day, folders in self._index(folder).items()}
        return self._read(
            self._patterns(
                {d: [f] for d, f in latest.items() if f.startswith(prefixes)}
            )
        )

    def files(self) -> DataFrame:
        """List the partition and `length` of each active data file without opening it."""
        schema = StructType.fromDDL(f"{self.date_partition} date, length bigint")
        reader = self.spark.read.format("binaryFile")
        return self._scan(reader, self._patterns(self._index()), schema)

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return set(self._index())

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in `rows`, bounded by the number of days."""
        return {row[0] for row in rows.select(self.date_partition).distinct().collect()}

    def is_done(self, key: str) -> bool:
        """Return whether a batch is committed, and refresh the published views if so.

        The refresh recovers from a run that was interrupted right after its commit.
        """
        if is_committed := self.has(key):
            self._refresh_views()
        return is_committed

    def write(self, rows: DataFrame, folder: str, rebalance: bool = True) -> None:
        """Write rows to a new batch folder using the table's schema and partitioning."""
        typed_df = rows.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self.date_partition:
            write_partitioned(typed_df, folder, self.date_partition, rebalance)
        else:
            typed_df.write.mode("append").parquet(folder)

    @contextmanager
    def new_batch(
        self, key: str, index_overrides: Index | None = None
    ) -> Iterator[str]:
        """Yield a staging folder for rows to append, then commit it with the updated index."""
        with super().new_batch(key) as staging_folder:
            yield staging_folder
            if self.date_partition:
                index = self._index() | (index_overrides or {})
                batch_name = self._next_name(key)
                for day in self._partitions_in(staging_folder):
                    index[day] = [*index.get(day, []), batch_name]
                self._write_index(index, staging_folder)
        self._refresh_views()

    def append(self, key: str, rows: DataFrame, rebalance: bool = True) -> None:
        """Append the rows as one batch, unless the batch key is already committed."""
        if not self.is_done(key):
            with self.new_batch(key) as staging_folder:
                self.write(rows, staging_folder, rebalance)

    def replacing(
        self,
        key: str,
        rows: DataFrame,
        partitions: Collection[Partition],
        rebalance: bool = True,
    ) -> AbstractContextManager[str]:
        """Like `replace`, but yield the staging folder so hidden sidecar files commit with it."""
        version = self._next_version()
        self.write(rows, f"{self.path}/{version}", rebalance)
        return self._switching_to(version, key, partitions)

    def replace(
        self,
        key: str,
        rows: DataFrame,
        partitions: Collection[Partition] = (),
        rebalance: bool = True,
    ) -> None:
        """Replace the partitions present in `rows` and clear any others listed in `partitions`."""
        with self.replacing(key, rows, partitions, rebalance):
            pass

    def upsert(
        self,
        key: str,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the affected partitions with the result of `merge(existing, changes)`.

        The write is skipped if the batch key is already committed.
        """
        if not self.batches():
            self.replace(key, merge(self.read(), changes))
        elif not self.is_done(key):
            with cached(changes):
                affected_days = self.partitions_of(changes)
                self.replace(
                    key, merge(self.read(affected_days), changes), affected_days
                )

    def merge_files(self, key: str, file_counts: Mapping[Partition, int]) -> None:
        """Compact each given partition to roughly its target file count, in a single commit.

        The data is already partitioned on disk, so each partition is rewritten by its own job.
        Rows are shuffled only if the scan has fewer tasks than the target file count.
        """
        index = self._index()
        version = self._next_version()
        partition_col = self.date_partition

        def compact_partition(day: Partition, num_files: int) -> None:
            df = self._read(self._patterns({day: index[day]})).drop(partition_col)
            can_coalesce = num_files == 1 or df.rdd.getNumPartitions() >= num_files
            writer = (
                df.coalesce(num_files) if can_coalesce else df.repartition(num_files)
            ).write
            if num_files > 2:
                # Coalesced tasks can be skewed, so cap files at about twice the average row count.
                writer = writer.option(
                    "maxRecordsPerFile", 2 * df.count() // num_files + 1
                )
            writer.parquet(
                f"{self.path}/{version}/{partition_col}={_partition_name(day)}"
            )

        actions = [
            partial(compact_partition, day, count) for day, count in file_counts.items()
        ]
        max_workers = min(
            2 * self.spark.sparkContext.defaultParallelism, _MAX_CONCURRENT_MERGES
        )
        run_concurrently(self.spark, actions, max_workers)
        with self._switching_to(version, key, file_counts):
            pass

    def superseded_folders(self) -> list[str]:
        """List `_versions` partition folders absent from the latest index, for a retention job."""
        index, superseded = self._index(), []
        for name in child_names(self.spark, f"{self.path}/{_VERSIONS_FOLDER}"):
            version = f"{_VERSIONS_FOLDER}/{name}"
            superseded += [
                f"{self.path}/{version}/{self.date_partition}={_partition_name(day)}"
                for day in self._partitions_in(f"{self.path}/{version}")
                if version not in index.get(day, [])
            ]
        return superseded

    def publish(self, namespace: str, view: str) -> str:
        """Register the table as a catalog view that is refreshed after every commit."""
        make_folder(
            self.spark, f"{self.path}/_views/{quote(json.dumps([namespace, view]), '')}"
        )
        return publish_view(self.spark, namespace, view, self._as_sql())

    def _next_version(self) -> str:
        return f"{_VERSIONS_FOLDER}/{self._next_name(uuid4().hex)}"

    def _switching_to(
        self, version: str, key: str, partitions: Collection[Partition]
    ) -> AbstractContextManager[str]:
        new_entries = dict.fromkeys(
            self._partitions_in(f"{self.path}/{version}"), [version]
        )
        return self.new_batch(key, dict.fromkeys(partitions, []) | new_entries)

    def _refresh_views(self) -> None:
        for name in child_names(self.spark, f"{self.path}/_views"):
            publish_view(self.spark, *json.loads(unquote(name)), self._as_sql())

    def _as_sql(self) -> str:
        sources = []
        for root, patterns in self._patterns(self._index()).items():
            root = qualify_path(self.spark, root)
            pattern = f"{escape_glob(root)}/{{{','.join(patterns)}}}"
            sources.append(parquet_glob_sql(pattern, basePath=root))
        empty_sql = f"inline(cast(NULL AS array<{self.schema.simpleString()}>))"
        date_col = self.date_partition
        columns = ", ".join(
            f"date({c}) AS {c}" if c == date_col else c for c in self.schema.names
        )
        return " UNION ALL ".join(
            f"SELECT {columns} FROM {src}" for src in sources or [empty_sql]
        )

    def _index(self, folder: str | None = None) -> Index:
        if (folder := folder or self.latest()) is None:
            return {}
        metadata = json.loads(read_file(self.spark, f"{folder}/{_INDEX_FILE}"))
        return {
            _parse_partition(name): folders
            for name, folders in metadata["partitions"].items()
        }

    def _write_index(self, index: Index, folder: str) -> None:
        metadata = {
            "schema": self.schema.jsonValue(),
            "date_partition": self.date_partition,
            "partitions": {
                _partition_name(day): paths for day, paths in index.items() if paths
            },
        }
        write_file(self.spark, f"{folder}/{_INDEX_FILE}", json.dumps(metadata).encode())

    def _partitions_in(self, folder: str) -> list[Partition]:
        specs = (name.partition("=") for name in child_names(self.spark, folder))
        return [
            _parse_partition(value)
            for column, _, value in specs
            if column == self.date_partition
        ]

    def _patterns(self, index: Index) -> dict[str, list[str]]:
        """Build one glob per batch matching its indexed partitions, grouped by root path."""
        partitions_by_folder = defaultdict(list)
        patterns = defaultdict(list)
        for day, folders in index.items():
            for folder in folders:
                partitions_by_folder[folder].append(_partition_name(day))
        for folder, names in partitions_by_folder.items():
            root, _, batch = f"{self.path}/{folder}".rpartition("/")
            patterns[root].append(
                f"{batch}/{self.date_partition}={{{','.join(names)}}}"
            )
        return patterns

    def _read(self, patterns: dict[str, list[str]]) -> DataFrame:
        reader = self.spark.read.format("parquet").schema(self.schema)
        return self._scan(reader, patterns, self.schema)

    def _scan(
        self,
        reader: DataFrameReader,
        patterns: dict[str, list[str]],
        schema: StructType,
    ) -> DataFrame:
        if not patterns:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        columns = [
            F.col(c).cast("date") if c == self.date_partition else c
            for c in schema.names
        ]
        dfs = [
            reader.option("basePath", root).load(
                [f"{escape_glob(root)}/{glob}" for glob in globs]
            )
            for root, globs in patterns.items()
        ]
        return reduce(DataFrame.union, [df.select(*columns) for df in dfs])


def open_table(spark: SparkSession, path: str) -> BatchTable | None:
    """Open the partitioned batch table at `path`, or return None if it has no committed index."""
    latest_batch = BatchFolder(spark, path).latest()
    if latest_batch is None or _INDEX_FILE not in child_names(spark, latest_batch):
        return None
    metadata = json.loads(read_file(spark, f"{latest_batch}/{_INDEX_FILE}"))
    return BatchTable(
        spark, path, StructType.fromJson(metadata["schema"]), metadata["date_partition"]
    )
