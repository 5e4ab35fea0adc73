"""Versioned Parquet tables with atomic commits.

Spark cannot safely overwrite a Parquet directory: a failed job loses the old rows and readers see a partial
table. Instead, every write goes to a new directory and is committed by a numbered JSON manifest listing the
table's paths. Until that manifest exists, readers see the previous version. Nothing is overwritten or deleted.

    <table>/data/<write id>/[_partition=<name>/]part-*.parquet
    <table>/_versions/0000000001.json
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from types import MappingProxyType
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tablewatch.functions import ColumnOrName
from tablewatch.operators.joins import can_broadcast, split_by_bloom_filter
from tablewatch.operators.stacking import union_by_name
from tablewatch.settings import get_rows_per_task
from tablewatch.sources import UnknownTableError
from tablewatch.sources.filesystem import FileSystem
from tablewatch.sources.frames import create_local_df

Transform = Callable[[DataFrame], DataFrame]
# A SQL expression for a row's partition value, or a function that derives the expression from a table's initial data.
Partitioning = str | Callable[[DataFrame], str | None] | None

_PARTITION_COLUMN = "_partition"
_EMPTY_METADATA = MappingProxyType({})

# Skip the shuffle on write as long as that produces at most this multiple of the required file count.
_MAX_WRITE_FANOUT = 10


def _parse_partition_value(path: str) -> str:
    return unquote(path.partition(f"/{_PARTITION_COLUMN}=")[2].partition("/")[0])


def _partition_value_expr(partition_by: str) -> Column:
    return coalesce(expr(partition_by).cast("string"), lit("none"))


def _is_clustered_by_partition(df: DataFrame, partition_by: str) -> bool:
    """Return whether ``df`` can be written unshuffled without creating many small files. Runs one Spark job."""
    task_partitions_df = df.select(
        spark_partition_id().alias("task"),
        _partition_value_expr(partition_by).alias(_PARTITION_COLUMN),
    )
    required_files = ceil(count("*") / get_rows_per_task(df.sparkSession))
    excess_files_df = task_partitions_df.groupBy(_PARTITION_COLUMN).agg(
        (count_distinct("task") - _MAX_WRITE_FANOUT * required_files).alias("excess")
    )
    return excess_files_df.agg(zeroifnull(F.sum("excess"))).first()[0] <= 0


@dataclass(frozen=True)
class FileSet:
    """Parquet files or directories under ``root`` that are read together as one relation."""

    root: str
    schema: StructType
    paths: tuple[str, ...] = ()
    partition_by: str | None = None

    @classmethod
    def write(
        cls,
        df: DataFrame,
        root: str,
        partition_by: str | None = None,
        order: Sequence[str] = (),
        *,
        unshuffled: DataFrame | None = None,
        columns: Sequence[ColumnOrName] = (),
    ) -> FileSet:
        """Write ``df`` to a new directory. Rebalancing gives large partitions many write tasks and small ones one.

        The remaining options apply only with ``partition_by``. ``unshuffled`` holds additional rows that bypass the
        shuffle. ``columns`` is the output projection, which is evaluated only after the shuffle and the sort.
        """
        write_dir = f"data/{uuid4().hex}"
        if partition_by is None:
            if unshuffled is not None or columns:
                raise ValueError("unshuffled and columns need partition_by")
            df.write.parquet(f"{root}/{write_dir}", compression="snappy")
            return cls(root, df.schema, (write_dir,))
        partitioned_df = df.withColumn(
            _PARTITION_COLUMN, _partition_value_expr(partition_by)
        ).hint("rebalance", _PARTITION_COLUMN)
        if unshuffled is not None:
            partitioned_df = union_by_name(
                [
                    partitioned_df,
                    unshuffled.withColumn(
                        _PARTITION_COLUMN, _partition_value_expr(partition_by)
                    ),
                ]
            )
        sorted_df = partitioned_df.sortWithinPartitions(_PARTITION_COLUMN, *order)
        output_df = (
            sorted_df.select(*columns, _PARTITION_COLUMN) if columns else sorted_df
        )
        output_df.write.parquet(
            f"{root}/{write_dir}", partitionBy=_PARTITION_COLUMN, compression="snappy"
        )
        partition_dirs = FileSystem(df.sparkSession, root).names(
            f"{write_dir}/{_PARTITION_COLUMN}=*"
        )
        return cls(
            root,
            output_df.drop(_PARTITION_COLUMN).schema,
            tuple(f"{write_dir}/{name}" for name in partition_dirs),
            partition_by,
        )

    @classmethod
    def from_json(cls, root: str, manifest: Mapping) -> FileSet:
        return cls(
            root,
            StructType.fromJson(manifest["schema"]),
            tuple(manifest["paths"]),
            manifest.get("partition_by"),
        )

    def to_json(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "paths": self.paths,
            "partition_by": self.partition_by,
        }

    @property
    def locations(self) -> list[str]:
        """Full paths, which any Parquet reader can open."""
        return [f"{self.root}/{path}" for path in self.paths]

    @property
    def partitions(self) -> set[str]:
        return {_parse_partition_value(path) for path in self.paths}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files into a DataFrame. Columns missing from older files are null."""
        if not self.paths:
            return create_local_df(spark, [], self.schema.toNullable())
        return spark.read.schema(self.schema).parquet(*self.locations)

    def size(self, spark: SparkSession) -> int:
        """Return the total file size in bytes."""
        return sum(map(FileSystem(spark, self.root).size, self.paths))

    def with_paths(self, paths: Iterable[str]) -> FileSet:
        return FileSet(self.root, self.schema, tuple(paths), self.partition_by)

    def only(self, partitions: Collection[str] | None) -> FileSet:
        """Return the files in the given partitions, or all files if ``partitions`` is ``None``."""
        return self.with_paths(
            path
            for path in self.paths
            if partitions is None or _parse_partition_value(path) in partitions
        )

    def minus(self, other: FileSet) -> FileSet:
        excluded_paths = set(other.paths)
        return self.with_paths(
            path for path in self.paths if path not in excluded_paths
        )

    def plus(self, other: FileSet) -> FileSet:
        """Combine two file sets and merge their schemas. New columns are allowed, but type changes are not."""
        fields_by_name = {column.name: column for column in self.schema}
        for column in other.schema:
            existing = fields_by_name.setdefault(column.name, column)
            if existing.simpleString() != column.simpleString():
                raise TypeError(
                    f"cannot add {column.simpleString()} to stored {existing.simpleString()}"
                )
        partition_by = (
            other.partition_by
            if not self.paths or self.partition_by == other.partition_by
            else None
        )
        return FileSet(
            self.root,
            StructType(list(fields_by_name.values())),
            self.paths + other.paths,
            partition_by,
        )


class VersionLog:
    """A directory's commit log of numbered JSON manifests. The highest number is the current version."""

    def __init__(self, spark: SparkSession, root: str):
        self._files = FileSystem(spark, root)

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and manifest, or ``(0, {})`` before the first commit."""
        name = self._files.last_name("_versions/*.json")
        if name is None:
            return 0, {}
        return int(name.removesuffix(".json")), json.loads(
            self._files.read_text(f"_versions/{name}")
        )

    def publish(self, version: int, manifest: Mapping) -> None:
        """Commit ``manifest`` as ``version``. Raises if another writer committed that version first."""
        self._files.create_text(f"_versions/{version:010d}.json", json.dumps(manifest))


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` is metadata committed with the data, so a job can tell what is already loaded."""

    number: int
    files: FileSet
    notes: dict = field(default_factory=dict)


class StoredTable:
    """A versioned table with atomic writes.

    Concurrent appends are supported. Any other write fails if another writer commits while it is in progress.
    ``initial`` provides the contents until the first write, so an existing table can be adopted without copying it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        initial: DataFrame | None = None,
        partition_by: Partitioning = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._initial = initial
        self._partition_by = partition_by
        self._order = order
        self._versions = VersionLog(spark, path)

    def version(self) -> TableVersion:
        """Return the current version, or version 0 with no files if the table has never been written."""
        number, manifest = self._versions.latest()
        if not number:
            return TableVersion(0, FileSet(self.path, StructType()))
        return TableVersion(
            number, FileSet.from_json(self.path, manifest), manifest["notes"]
        )

    def exists(self) -> bool:
        return self._initial is not None or self.version().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self.version()
        if version.number:
            return version.files.read(self.spark)
        if self._initial is None:
            raise UnknownTableError(f"no table is stored at {self.path}")
        return self._initial

    def create(self, schema: StructType) -> None:
        """Create an empty, readable table, replacing any existing contents."""
        self._publish(self.version(), FileSet(self.path, schema), {})

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if no version exists. Never truncates a table created by a concurrent job."""
        base_version = self.version()
        if not base_version.number:
            with suppress(FileExistsError):
                self._publish(base_version, FileSet(self.path, schema), {})

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        base_version = self.version()
        new_files = self._write(df)
        self._publish(base_version, new_files, {})
        return new_files.read(self.spark)

    def append(
        self,
        df: DataFrame,
        *,
        notes: Mapping = _EMPTY_METADATA,
        verify: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Append ``df`` without rewriting existing files and return the new rows read back from storage.

        ``verify`` runs after the files are written. If it raises, they are never committed.
        """
        new_files = self._write(df, self.version().files.partition_by)
        if verify:
            verify()
        while True:
            base_version = self.version()
            needs_initial_write = not base_version.number and self._initial is not None
            existing_files = (
                self._write(self._initial, new_files.partition_by)
                if needs_initial_write
                else base_version.files
            )
            # On a commit conflict, retry on top of the other writer's version.
            with suppress(FileExistsError):
                self._publish(
                    base_version,
                    existing_files.plus(new_files),
                    {**base_version.notes, **notes},
                )
                return new_files.read(self.spark)

    def rewrite(
        self,
        transform: Transform,
        changes_df: DataFrame | None = None,
        *,
        on: Sequence[str] = (),
        notes: Mapping = _EMPTY_METADATA,
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` (all by default) by applying ``transform`` to their rows.

        Other partitions are neither read nor written, so the cost scales with the affected partitions.
        Pass ``on`` only if ``transform`` affects just the rows that match ``changes_df`` on those keys. The rest of a large
        table then bypasses ``transform``, gets null in any added column, and is shuffled only if not clustered by partition.
        """
        base_version = self.version()
        affected_files, partition_by = (
            base_version.files,
            base_version.files.partition_by,
        )
        if partition_by and changes_df is not None:
            affected_files = base_version.files.only(
                {
                    name
                    for (name,) in changes_df.select(
                        _partition_value_expr(partition_by)
                    )
                    .distinct()
                    .collect()
                }
            )
        existing_df = (
            affected_files.read(self.spark) if base_version.number else self.read()
        )
        if not partition_by:
            # Include the incoming rows when choosing the partitioning, since the table may still be empty.
            partition_by = self._partitioning_for(
                existing_df
                if changes_df is None
                else union_by_name([existing_df, changes_df])
            )
        if not on or can_broadcast(existing_df):
            new_files = self._write(transform(existing_df), partition_by)
        else:
            candidates_df, unaffected_df = split_by_bloom_filter(
                existing_df, changes_df, on
            )
            if partition_by and _is_clustered_by_partition(existing_df, partition_by):
                new_files = FileSet.write(
                    transform(candidates_df),
                    self.path,
                    partition_by,
                    self._order,
                    unshuffled=unaffected_df,
                )
            else:
                new_files = self._write(
                    union_by_name([transform(candidates_df), unaffected_df]),
                    partition_by,
                )
        self._publish(
            base_version,
            base_version.files.minus(affected_files).plus(new_files),
            {**base_version.notes, **notes},
        )

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the rows matching ``condition`` with ``df``."""
        if not self.exists():
            self.replace(df)
            return
        keep_condition = ~condition.eqNullSafe(True)
        self.rewrite(
            lambda existing_df: existing_df.filter(keep_condition).unionByName(df),
            self.read().filter(condition),
        )

    def compact(self) -> None:
        """Compact the small files left by repeated appends or merges into fewer, larger files."""
        base_version = self.version()
        self._publish(base_version, self._write(self.read()), base_version.notes)

    def _partitioning_for(self, df: DataFrame) -> str | None:
        return (
            self._partition_by(df)
            if callable(self._partition_by)
            else self._partition_by
        )

    def _write(self, df: DataFrame, partition_by: str | None = None) -> FileSet:
        return FileSet.write(
            df, self.path, partition_by or self._partitioning_for(df), self._order
        )

    def _publish(self, base_version: TableVersion, files: FileSet, notes: dict) -> None:
        self._versions.publish(
            base_version.number + 1, files.to_json() | {"notes": notes}
        )


def read_location(spark: SparkSession, path: str) -> DataFrame:
    """Read a path that contains either a stored table or plain Parquet."""
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
