"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import inspect
import math
import re
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import ModuleType
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hazemart.sources.store import TableStore
from hazemart.tables import Table

Rows = Iterable[Mapping[str, Any]]

# Default values for columns that a test row omits.
DEFAULTS_BY_TYPE = {"string": "x", "boolean": False, "timestamp_ntz": "2025-01-01"}
DEFAULTS_BY_COLUMN = {
    "station_code": "A",
    "pays_code": "FRA",
    "parameter_code": "pm25",
    "unite": "ug/m3",
    "is_active": True,
    "source_active_station": True,
    "timezone_name": "UTC",
    "datetime_first_utc": "2020-01-01",
    "datetime_last_utc": "2025-01-04",
}
ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(text)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def create_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table with the table's schema.

    Timestamps may be given as strings, and decimals as strings or plain numbers.
    """
    rows = list(rows)
    columns = {}
    for name, sql_type in table.columns.items():
        default = DEFAULTS_BY_COLUMN.get(name, DEFAULTS_BY_TYPE.get(sql_type, 1))
        values = [row.get(name, default) for row in rows]
        if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", sql_type):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(
                values, pa.decimal128(*map(int, decimal_match.groups()))
            )
            continue
        if sql_type == "timestamp_ntz":
            values = [
                at(value) if isinstance(value, str) else value for value in values
            ]
        columns[name] = pa.array(values, ARROW_TYPES[sql_type])
    return pa.table(columns)


def create_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    """Create a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, tables: Mapping[Table, Rows]) -> str:
    """Write each table as a single Parquet file and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(table, rows), folder / f"{table.name}.parquet"
        )
    return str(folder)


def write_landing_file(landing: TableStore, table: Table, rows: Rows) -> None:
    """Write the rows to a new Parquet file in the table's landing folder."""
    folder = Path(landing.path(table))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def list_data_files(store: TableStore, table: Table) -> set[str]:
    """Return the paths of the table's Parquet files, relative to its folder."""
    folder = Path(store.path(table))
    return {str(file.relative_to(folder)) for file in folder.rglob("*.parquet")}


def to_sorted_tuples(rows: Iterable[Iterable[Any]]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, using floats only as tiebreakers."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls last."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_duckdb_query(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over a folder of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert all(map(_is_same, got, wanted)) and len(got) == len(
            wanted
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL run over the folder."""
    columns, expected = run_duckdb_query(folder, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), expected)


def _is_same(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
