"""Shared storage for checkpoints and results, and file system helpers."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import partial, wraps

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Cleanup callbacks for unreleased scratch tables, and the tables in the innermost active scope.
_cleanup_callbacks: dict[DataFrame, Callable[[], None]] = {}
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder, which
    lasts as long as the program.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tasteloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Like `spool`, but faster for small tables and slower for large."""
    spark = rows.sparkSession
    shared_folder(spark)
    table = rows.checkpoint()
    folder = table._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    _cleanup_callbacks[table] = partial(HadoopFileSystem(spark, folder).remove, folder)
    return _register_in_scope(table)


def spool(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory, so it survives executor loss.

    The files are deleted on `release`, when the enclosing `scratch_scope` ends or on process exit.
    """
    spark = rows.sparkSession
    folder = f"{shared_folder(spark)}/spool-{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    _cleanup_callbacks[table] = partial(HadoopFileSystem(spark, folder).remove, folder)
    return _register_in_scope(table)


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables from `spool` or `materialize`. Other tables are ignored."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            # Best effort: the JVM may have shut down, and leftover scratch files are not fatal.
            with suppress(Py4JError, OSError):
                cleanup()


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Track the scratch tables created inside the block and release them on exit."""
    tables: list[DataFrame] = []
    token = _scope.set(tables)
    try:
        yield tables
    finally:
        _scope.reset(token)
        release(*tables)


def keeps_only_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to spool its result and release its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as tables:
            result = spool(operator(*args, **kwargs))
            tables.remove(result)
        return _register_in_scope(result)

    return wrapper


def _register_in_scope(table: DataFrame) -> DataFrame:
    _scope.get([]).append(table)
    return table


@atexit.register
def _release_all() -> None:
    release(*_cleanup_callbacks)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. a loss history) via Arrow, so reads need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a local, HDFS or object store directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, folder: str) -> int:
        """Return the total size of `folder` in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def remove(self, folder: str) -> None:
        self._system.delete(self._path(folder), True)
