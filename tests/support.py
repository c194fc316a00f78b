"""Helpers for building test data and comparing results."""

import inspect
import io
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

BASE_TIMESTAMP = datetime(2025, 1, 1)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01."""
    return BASE_TIMESTAMP + timedelta(**offset)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with null."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_rows(path: Path, schema: str, rows: Iterable[dict | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_data_dir(data_dir: Path, **tables: tuple[str, Iterable[dict | tuple]]) -> str:
    """Write each ``name=(schema, rows)`` table to ``<data_dir>/<name>.parquet`` and return the directory path."""
    for name, (schema, rows) in tables.items():
        write_rows(data_dir / f"{name}.parquet", schema, rows)
    return str(data_dir)


def load_job_sql(job: Callable, name: str | None = None) -> str | None:
    """Read ``sql/<name>.sql`` next to the job's module, if it exists. ``name`` defaults to the job's name."""
    path = Path(inspect.getfile(job)).with_name("sql") / f"{name or job.__name__}.sql"
    return path.read_text() if path.exists() else None


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return type(left) is type(right) and left == right


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [f"{value:.6g}" for value in row if isinstance(value, float)],
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in value and type, ignoring row order and comparing floats within a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row!r}, expected {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> int:
    """Assert that ``df`` has the same columns and rows as the query result, and return the row count."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"found {df.columns}, expected {columns}"
    assert_rows_equal(df, rows, tolerance)
    return len(rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_and_measure_shuffle(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Run a job in a local session and return its rows and the size in bytes of its remaining shuffle files."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    rows = collect_tuples(job())
    shuffle_bytes = 0
    for file in list_shuffle_files() - existing_files:
        # Spark may clean up a finished shuffle at any time.
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    return rows, shuffle_bytes
