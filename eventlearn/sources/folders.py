"""Manage the directories for job outputs and intermediate tables."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|_SUCCESS|_temporary|\w+=.*|\..*\.crc")

_active_scratch_scopes: ContextVar[list["Scratch"]] = ContextVar("open_scratches")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="eventlearn-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/eventlearn/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, which survives executor loss and keeps partitions and row order."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def resolve_save_mode(spark: SparkSession, path: str, overwrite: bool) -> str:
    """Return the Spark save mode. Only previous output may be overwritten, so a wrong path cannot delete other data."""
    if not overwrite:
        return "errorifexists"
    unexpected_entries = [
        name
        for name in Folder(spark, path).names()
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_entries:
        raise ValueError(
            f"Not replacing {path}, since {unexpected_entries[0]} is not part of an earlier output"
        )
    return "overwrite"


def write_table(
    df: DataFrame, path: str, overwrite: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
    df.write.mode(resolve_save_mode(df.sparkSession, path, overwrite)).partitionBy(
        *partition_by
    ).parquet(path)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(df.columns) if partition_by else saved_df


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Sequence
) -> DataFrame:
    """Overwrite the table's partitions for ``values`` with ``df``, and read those partitions back."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=column
    )
    # Dynamic partition overwrite leaves stale rows in partitions with no new data, so clear those explicitly.
    for value in set(values) - {
        row[0] for row in df.select(column).distinct().collect()
    }:
        write_table(
            df.drop(column).limit(0), f"{path}/{column}={value}", overwrite=True
        )
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.where(saved_df[column].isin(*values)).select(df.columns)


def write_once(spark: SparkSession, root: str, write_fn: Callable[[str], None]) -> str:
    """Return the path of an artifact under ``root``, calling ``write_fn`` with it unless an earlier write completed."""
    success_markers = Folder(spark, f"{root}/_finished")
    if not success_markers.names():
        attempt_id = uuid.uuid4().hex
        write_fn(f"{root}/{attempt_id}")
        success_markers.add_empty_file(attempt_id)
    return f"{root}/{success_markers.names()[0]}"


class JobOutput:
    """The output directory for a job's tables. Defaults to a new temporary path."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, overwrite: bool = False
    ):
        self.root = root or new_temp_path(spark, "output")
        self.overwrite = overwrite

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return write_table(df, self.path(name), self.overwrite, partition_by)


class Scratch:
    """Intermediate tables of one computation, stored in a dedicated directory under the shared root.

    They are deleted on ``release``, at the end of the enclosing ``scratch_scope``, or at the latest
    when the application exits. A lazily evaluated result may depend on them until then.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_temp_path(spark, "scratch"))
        self._saved: dict[DataFrame, str] = {}
        _active_scratch_scopes.get([]).append(self)

    def save(self, df: DataFrame) -> DataFrame:
        name = uuid.uuid4().hex
        saved_df = write_table(df, f"{self._folder.path}/{name}")
        self._saved[saved_df] = name
        self._folder.file_system.deleteOnExit(self._folder.location)
        return saved_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``save``, which must no longer be in use. Other DataFrames are ignored."""
        for table in tables:
            if table in self._saved:
                self._folder.file_system.delete(
                    self._folder.child(self._saved.pop(table)), True
                )

    def release_all(self) -> None:
        self._saved.clear()
        self._folder.file_system.delete(self._folder.location, True)
        self._folder.file_system.cancelDeleteOnExit(self._folder.location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this scope on exit. All results must be written before it ends."""
    token = _active_scratch_scopes.set([])
    try:
        yield
    finally:
        for scratch in _active_scratch_scopes.get():
            scratch.release_all()
        _active_scratch_scopes.reset(token)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self.location = self._to_path(path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.file_system.exists(self.location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(self.location)
        )

    def holds(self, pattern: str) -> bool:
        return bool(self.file_system.globStatus(self.child(pattern)))

    def add_folder(self, name: str) -> None:
        self.file_system.mkdirs(self.child(name))

    def add_empty_file(self, name: str) -> None:
        self.file_system.create(self.child(name), False).close()
