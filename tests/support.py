"""Test helpers for building input tables and comparing results."""

import contextlib
import csv
import io
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from firsttry.jobs import Job, get_equivalent_sql
from firsttry.schema import TABLES

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    schema = pa.schema((field.name, ARROW_TYPES[field.type]) for field in TABLES[name])
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(job: Job, result: DataFrame, data_dir: str) -> None:
    """Assert that a job's result matches the output of its equivalent SQL."""
    assert_same_rows(result.toArrow(), run_sql(get_equivalent_sql(job), data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats with a tolerance."""
    actual, expected = _normalize_timestamps(actual), _normalize_timestamps(expected)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan printed by ``DataFrame.explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


def make_model_input(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> DataFrame:
    """Build a model input DataFrame from features and labels, using the array index as ``row_id``."""
    columns = {
        "row_id": np.arange(len(labels)),
        "label": pa.array(labels.astype(np.int32)),
        "features": pa.array(features.tolist(), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_in_row_order(result: DataFrame, column: str = "prediction") -> np.ndarray:
    """Collect one column as a NumPy array, sorted by ``row_id``."""
    return result.toArrow().sort_by("row_id")[column].to_numpy()


def read_text_rows(directory: Path) -> list[dict]:
    """Read all rows from the tab-separated part files in a directory, in file name order."""
    rows = []
    for path in sorted(Path(directory).glob("part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file, delimiter="\t")
    return rows


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, table.column_names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(field.type) for field in table.schema]

    def floats_last_sort_key(row: tuple) -> list[str]:
        return [
            repr(value)
            for _, value in sorted(zip(is_float, row), key=lambda pair: pair[0])
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=floats_last_sort_key
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
