"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainring.definitions import with_clean_table_ctes
from chainring.plans.threads import submit
from tests.shops import SCHEMAS

# Disable broadcast joins and partition coalescing so small inputs are planned like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def data_files(folder: Path) -> set[Path]:
    """Recursively list the data files in a folder. Spark never reuses a file name."""
    files = set(folder.rglob("part-*"))
    assert files, f"no data in {folder}"
    return files


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from the given rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=hours)


def make_change_record(
    change_id: int, order_id: int | None, at: float, **overrides
) -> tuple:
    """Build a change record for a valid shipped order at hour ``at``, with column ``overrides``."""
    defaults = {
        "customer_id": 1,
        "order_status": 4,
        "order_date": "2025-01-01",
        "required_date": "2025-01-05",
        "shipped_date": "2025-01-03",
        "store_id": 1,
        "staff_id": 1,
        "updated_at": timestamp_at_hour(at),
        "landed_at": timestamp_at_hour(at),
    }
    return change_id, order_id, *(defaults | overrides).values()


@contextmanager
def crash_after(owner, name: str) -> Iterator[None]:
    """Inject a failure right after the block calls function ``name`` of a class or module."""
    original = getattr(owner, name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(owner, name, call_then_fail)
        yield


def connect_duckdb(folder: str):
    """Open an in-process DuckDB connection with a view for each raw table in the folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the folder's clean tables and return the rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(with_clean_table_ctes(query)).fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_equal(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def collect_rows(rows: DataFrame | Iterable) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def largest_shuffle_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function to call after the block for the max shuffle records read by any task."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def get_max_records_read() -> int:
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        max_records = 0
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
            tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000).iterator()
            while tasks.hasNext():
                read_metrics = tasks.next().taskMetrics().get().shuffleReadMetrics()
                max_records = max(max_records, read_metrics.recordsRead())
        assert max_records, "nothing was shuffled"
        return max_records

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield get_max_records_read
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


class CollectedResult(NamedTuple):
    """The dtypes and collected rows of a DataFrame."""

    dtypes: list[tuple[str, str]]
    rows: list[tuple]


def collect_result(df: DataFrame) -> CollectedResult:
    return CollectedResult(df.dtypes, collect_rows(df))


def run_selected_jobs(
    request, jobs: Mapping[str, Callable], spark: SparkSession, folder: str
) -> dict[str, Future[CollectedResult]]:
    """Run the job in the ``name`` parameter of each selected test that uses the calling fixture.

    Jobs run concurrently because a single job leaves most cores idle on small inputs.
    """
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [
        test.callspec.params["name"]
        for test in dependent_tests
        if test.module is request.module
    ]

    def run_job(name: str) -> CollectedResult:
        return collect_result(jobs[name](spark, folder))

    with ThreadPoolExecutor(6) as pool:
        return {name: submit(pool, spark, run_job, name) for name in job_names}


def assert_matches_sql(actual: CollectedResult, query: str, folder: str) -> None:
    """Assert that the result's columns, types and rows match DuckDB's output for the query."""
    with connect_duckdb(folder) as connection:
        columns = connection.sql(f"DESCRIBE {query}").fetchall()
        expected_rows = connection.sql(query).fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in columns
    ]
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert expected_rows, "an empty answer proves nothing"
    assert_same_rows(actual.rows, expected_rows)
