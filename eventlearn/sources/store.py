"""Upserts on plain Parquet, for incremental and streaming jobs.

Parquet files are immutable, so each run or micro-batch writes only its changes to a new directory
and then creates a commit marker. Readers ignore directories without a marker. A job that fails
midway therefore leaves all its tables unchanged and is safe to rerun.

Files are sorted by the table's first column, so that reads filtered by id can use Parquet statistics
for data skipping. A store supports one writer at a time and never deletes files.
"""

import operator
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlearn.sources.folders import Folder, new_temp_path, scratch_scope

# Compaction fan-in: this many commits are compacted into one directory, this many of those into another,
# and so on. The first commit, usually the bulk of the data, is never rewritten.
# Readers depend on this value, so it cannot change for an existing store.
MERGED_AT_ONCE = 8

# Maximum rows per Parquet page, the smallest unit of data skipping.
_PAGE_ROWS = 2_000

_MAX_LISTED_IDS, _MAX_RANGES = 10_000, 32


@dataclass(frozen=True)
class Table:
    """A table definition. Tables with a key support upserts; tables without one are append-only."""

    name: str
    schema: str
    key: tuple[str, ...] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match the table schema."""
        return df.to(StructType.fromDDL(self.schema))


def _write_sorted(df: DataFrame, path: str) -> DataFrame:
    df.sortWithinPartitions(df.columns[0]).write.option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Commit:
    """The changes of one run. Each table can be written once; writes return the rows read back from storage."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        return _write_sorted(table.conform(df), f"{self._folder.path}/{table.name}")

    def upsert(
        self, table: Table, df: DataFrame, clear: DataFrame | None = None
    ) -> DataFrame:
        """Replace all stored rows for the keys in ``df``, and delete keys that appear only in ``clear``."""
        changes = table.conform(df).withColumn("_live", F.lit(True))
        if clear is not None:
            tombstones = clear.select(*table.key, F.lit(False).alias("_live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return (
            _write_sorted(changes, f"{self._folder.path}/{table.name}")
            .where("_live")
            .drop("_live")
        )


class Store:
    """Tables under one directory, committed atomically. Writers must list all their ``tables``; readers need not."""

    def __init__(
        self, spark: SparkSession, root: str | None, tables: Sequence[Table] = ()
    ):
        self.spark = spark
        self.root = root or new_temp_path(spark, "output")
        self._tables = tables
        self._markers = Folder(spark, f"{self.root}/_commits")
        self._commits = self._markers.names()

    @property
    def version(self) -> int:
        """The number of commits in the store."""
        return len(self._commits)

    def around(self, df: DataFrame, column: str) -> Column:
        """Build a pushdown predicate for ``read`` from a few ranges that cover all ids in ``df[column]``."""
        if not self._commits:
            return F.lit(False)
        ids = np.sort(
            df.select(column).distinct().limit(_MAX_LISTED_IDS).toArrow()[0].to_numpy()
        )
        if len(ids) == _MAX_LISTED_IDS:
            return F.col(column).between(*df.agg(F.min(column), F.max(column)).first())
        split_indices = 1 + np.sort(np.argsort(np.diff(ids))[1 - _MAX_RANGES :])
        ranges = [
            f"{column} BETWEEN {chunk[0]} AND {chunk[-1]}"
            for chunk in np.split(ids, split_indices)
            if len(chunk)
        ]
        return reduce(operator.or_, map(F.expr, ranges), F.lit(False))

    def read(self, table: Table, key_filter: Column | None = None) -> DataFrame:
        """Return a snapshot of the table as of the latest commit, unaffected by later commits.

        ``key_filter`` is an optional predicate on the key columns.
        """
        if not self._commits:
            fields = StructType.fromDDL(table.schema).fields
            null_columns = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in fields
            ]
            return self.spark.range(1).selectExpr(*null_columns).limit(0)
        paths = [
            f"{self.root}/{self._commits[0]}/{table.name}",
            *self._changes(table, 0, self.version - 1),
        ]
        df, *deltas = (
            self._scan(table, path).where(
                F.lit(True) if key_filter is None else key_filter
            )
            for path in paths
        )
        if deltas:
            changes = _get_latest_records(table, deltas)
            unchanged = (
                df.join(changes, list(table.key), "left_anti") if table.key else df
            )
            df = changes.unionByName(unchanged)
        return df.where("_live").drop("_live") if table.key else df

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage changes and commit them atomically if the block exits without an error."""
        version_prefix = f"{self.version:010d}"
        commit_id = f"{version_prefix}-{uuid.uuid4().hex}"
        folder = Folder(self.spark, f"{self.root}/{commit_id}")
        with scratch_scope():
            yield Commit(folder)
        for table in self._tables:
            folder.add_folder(table.name)
            if delta_paths := self._changes(
                table,
                self.version - _count_compacted_commits(self.version),
                self.version - 1,
            ):
                compacted = _get_latest_records(
                    table,
                    [
                        self._scan(table, path)
                        for path in (*delta_paths, f"{folder.path}/{table.name}")
                    ],
                )
                # Including the row hash lets a hot key spread across several files.
                repartitioned = compacted.repartitionByRange(
                    compacted[0], F.xxhash64(F.to_json(F.struct(compacted.columns)))
                )
                _write_sorted(repartitioned, f"{folder.path}/{table.name}.merged")
        if self._markers.holds(f"{version_prefix}-*"):
            raise RuntimeError(
                f"Another job has written to {self.root} in the meantime"
            )
        self._markers.add_empty_file(commit_id)
        self._commits.append(commit_id)

    def _changes(self, table: Table, after_version: int, end_version: int) -> list[str]:
        """Return the fewest delta paths that cover the commits in ``(after_version, end_version]``, oldest first."""
        if end_version <= after_version:
            return []
        num_commits = _count_compacted_commits(end_version)
        delta_path = f"{self.root}/{self._commits[end_version]}/{table.name}{'.merged' if num_commits > 1 else ''}"
        return [
            *self._changes(table, after_version, end_version - num_commits),
            delta_path,
        ]

    def _scan(self, table: Table, path: str) -> DataFrame:
        return self.spark.read.schema(
            f"{table.schema}, _live boolean" if table.key else table.schema
        ).parquet(path)


def _count_compacted_commits(version: int) -> int:
    """Return the number of commits compacted at ``version``, including that commit itself."""
    return (
        MERGED_AT_ONCE * _count_compacted_commits(version // MERGED_AT_ONCE)
        if version and version % MERGED_AT_ONCE == 0
        else 1
    )


def _get_latest_records(table: Table, deltas: Sequence[DataFrame]) -> DataFrame:
    """Return each key's rows from its latest delta, or all rows if there is no key. ``deltas`` are in commit order."""
    if not table.key or len(deltas) == 1:
        return reduce(DataFrame.unionByName, deltas)
    versioned = reduce(
        DataFrame.unionByName,
        (df.withColumn("_age", F.lit(-i)) for i, df in enumerate(deltas)),
    )
    ranked = versioned.withColumn(
        "_age", F.rank().over(Window.partitionBy(*table.key).orderBy("_age"))
    )
    return ranked.where("_age = 1").drop("_age")
