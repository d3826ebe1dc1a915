"""Helpers for comparing job output with independently computed reference results."""

import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tasteloom.session import BROADCAST_LIMIT_SETTING
from tasteloom.sources.storage import shared_folder
from tasteloom.sources.tables import SCHEMAS, table_path

WRITE_METHODS = ((DataFrameWriter, "parquet"), (ClassicDataFrame, "checkpoint"))
COLLECT_METHODS = ((ClassicDataFrame, "collect"), (ClassicDataFrame, "toArrow"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same schema and rows as the SQL query, ignoring row order."""
    assert_plan_scales(result)
    expected = run_sql(data_dir, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(collect_rows(result), collect_rows(expected))


def assert_plan_scales(result: DataFrame) -> None:
    """Assert that the plan has no cross join, row-at-a-time Python UDF or unpartitioned window."""
    plan = get_plan(result)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def get_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().simpleString()


def get_final_plan(result: DataFrame) -> str:
    """Return the executed plan without the initial AQE plans of the query and its subqueries."""
    final_lines, initial_plan_depth = [], math.inf
    for line in get_plan(result).splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if depth <= initial_plan_depth:
            final_lines.append(line)
            initial_plan_depth = depth if "== Initial Plan ==" in line else math.inf
    return "\n".join(final_lines)


@contextmanager
def watching(
    *methods: tuple[type, str], observe: Callable[[DataFrame], None]
) -> Iterator[None]:
    """Patch the given DataFrame or writer methods to pass the DataFrame to `observe` on each call."""

    def make_spy(original: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            observe(target if isinstance(target, DataFrame) else target._df)
            return original(target, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for owner, name in methods:
            patches.enter_context(
                patch.object(owner, name, make_spy(getattr(owner, name)))
            )
        yield


@contextmanager
def computed_tables() -> Iterator[list[DataFrame]]:
    """Record every DataFrame that is written, checkpointed or collected within the block."""
    dfs: list[DataFrame] = []
    with watching(*WRITE_METHODS, *COLLECT_METHODS, observe=dfs.append):
        yield dfs


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def scratch_tables(spark: SparkSession) -> set[Path]:
    """Return scratch table paths for this session only, since other sessions may share the directory."""
    sc = spark.sparkContext
    dir_uris = shared_folder(spark), sc.getCheckpointDir()
    shared_dir, checkpoint_dir = (Path(urlparse(uri).path) for uri in dir_uris)
    return {
        *shared_dir.glob(f"spool-{sc.applicationId}-*"),
        *checkpoint_dir.glob("rdd-*"),
    }


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, with floats equal within `tolerance`."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(left, right, tolerance), f"{left} != {right}"


def collect_vectors_by_id(df: DataFrame, id_column: str) -> dict[int, np.ndarray]:
    pairs = collect_rows(df.select(id_column, "features"))
    assert len({key for key, _ in pairs}) == len(pairs)
    return {key: np.array(features) for key, features in pairs}


def collect_user_and_movie_vectors(
    df: DataFrame,
) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """Collect the user and movie vectors from a (side, id, features) DataFrame."""
    return tuple(
        collect_vectors_by_id(df.where(df.side == side), "id")
        for side in ("user", "movie")
    )


def assert_same_vectors(actual: dict, expected: dict, tolerance: float = 1e-7) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        # The absolute floor allows for a dense solver's numerical noise on all-zero vectors.
        max_error = max(tolerance * np.linalg.norm(vector), 1e-12)
        assert np.linalg.norm(actual[key] - vector) <= max_error, key


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def without_broadcasts(spark: SparkSession, limit: int = 800) -> Iterator[None]:
    """Temporarily lower the broadcast thresholds so that the sample tables are not broadcast."""
    with (
        session_setting(spark, BROADCAST_LIMIT_SETTING, limit),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


@contextmanager
def started_together(
    check: Callable, cases: Iterable
) -> Iterator[dict[object, Future]]:
    """Run `check` on the cases concurrently, since small Spark jobs spend most of their time waiting."""
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(check, case) for case in cases}
        pool.shutdown(cancel_futures=True)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_call(
    owner: type, method: str, number: int, after: bool = False
) -> Iterator[None]:
    """Raise `SimulatedCrash` in place of call `number` to `method`, or just after it if `after` is set."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def call_or_crash(*args):
        should_crash = next(call_counter) >= number
        result = original(*args) if after or not should_crash else None
        if should_crash:
            raise SimulatedCrash
        return result

    with patch.object(owner, method, call_or_crash):
        yield


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, round(value, 6))
    return (0,) if value is None else (1, value)


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
