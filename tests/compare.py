"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

LABEL = "tests.label"
_DUCKDB_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_dataset(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(source)).create_view(table_path.stem)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the dataset and return its rows."""
    with connect_dataset(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def stored_plans() -> Iterator[dict[str, list[str]]]:
    """Capture the plan of every write and checkpoint, keyed by the session's ``LABEL`` setting."""
    plans = defaultdict(list)

    def with_plan_capture(original: Callable) -> Callable:
        def wrapper(
            instance: DataFrame | DataFrameWriter, *args: object, **kwargs: object
        ) -> object:
            df = instance if isinstance(instance, DataFrame) else instance._df
            plans[df.sparkSession.conf.get(LABEL, "")].append(get_physical_plan(df))
            return original(instance, *args, **kwargs)

        return wrapper

    sinks = [(DataFrameWriter, name) for name in ("save", "parquet", "csv")]
    with ExitStack() as patches:
        for cls, name in [*sinks, (ClassicDataFrame, "checkpoint")]:
            patches.enter_context(
                patch.object(cls, name, with_plan_capture(getattr(cls, name)))
            )
        yield plans


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows(
    df: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance."""
    actual_rows = _sort_rows(df.collect() if isinstance(df, DataFrame) else df)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns, types and rows match a DuckDB query result."""
    with connect_dataset(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _DUCKDB_TYPES.get(dtype, dtype)
            for dtype in (str(t).lower() for t in result.types)
        ]
        assert df.dtypes == list(zip(result.columns, types, strict=True)), (
            df.dtypes,
            types,
        )
        assert_rows(df, result.fetchall())
