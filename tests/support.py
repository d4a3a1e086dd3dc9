"""Helpers for building small tables and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hazardline.schemas import TABLE_SCHEMAS, to_ddl

START_TIME = datetime(2025, 5, 10, 8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(minutes: float, micros: int = 0) -> datetime:
    return START_TIME + timedelta(minutes=minutes, microseconds=micros)


def create_arrow_table(schema: dict[str, str], rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(
    spark: SparkSession, schema: str | dict[str, str], rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with a named source table's schema or an explicit one. Omitted fields are null."""
    schema = TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(
        create_arrow_table(schema, records) if records else [], to_ddl(schema)
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(df)]


def format_schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    with create_duckdb_connection(folder) as connection:
        return connection.sql(query).fetchall()


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(row, expected_row), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, folder: str, query: str) -> None:
    """Assert that the schema and rows match the result of running the query in DuckDB on the folder's tables."""
    with create_duckdb_connection(folder) as connection:
        result = connection.sql(query)
        expected_dtypes = [
            (name, _to_spark_type(str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ]
        assert (
            actual.dtypes == expected_dtypes
        ), f"found {actual.dtypes}, expected {expected_dtypes}"
        assert_same_rows(actual, result.fetchall())


def weighted_f1(pairs: list[tuple[str, str]]) -> float:
    """Return the support-weighted F1 score for (true, predicted) label pairs."""
    support = Counter(y_true for y_true, _ in pairs)
    predicted_counts = Counter(y_pred for _, y_pred in pairs)
    true_positives = Counter(y_true for y_true, y_pred in pairs if y_true == y_pred)
    return sum(
        count * 2 * true_positives[label] / (count + predicted_counts[label])
        for label, count in support.items()
    ) / len(pairs)


def _to_spark_type(dtype: str) -> str:
    return (
        f"array<{_to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype.lower())
    )


def _sort_key(row: tuple) -> tuple:
    values = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    non_float_key = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in values
        if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
