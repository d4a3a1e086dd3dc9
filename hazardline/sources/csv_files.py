"""CSV I/O that round-trips values, preserving microseconds, leading and trailing whitespace, quotes and newlines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.functions.values import nan_to_null
from hazardline.schemas import TABLE_SCHEMAS, SchemaError, to_ddl
from hazardline.sources import files

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
_WRITE_OPTIONS = {**_COMMON_OPTIONS, "timestampNTZFormat": TIME_FORMAT}
_READ_OPTIONS = {**_COMMON_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}

# Maps alternative column names used in exports to the declared names.
_COLUMN_ALIASES = {"timestamp": "ts"}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files to a new directory, each with a header, even if there are no rows.

    Row order is preserved across files. Array columns are flattened to semicolon-separated strings.
    """
    array_columns = {
        name: F.col(name).cast("array<string>")
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    }
    flattened_df = rows.withColumns(
        {name: F.array_join(column, "; ") for name, column in array_columns.items()}
    )
    flattened_df.write.options(**_WRITE_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, path: str, column_types: dict[str, str]) -> DataFrame:
    """Read CSV files whose columns match ``column_types``, in order. A type mismatch fails the read."""
    return (
        spark.read.options(**_READ_OPTIONS, enforceSchema="false")
        .schema(to_ddl(column_types))
        .csv(path)
    )


def read_source_csv(
    spark: SparkSession, folder: str, table: str, add_ids: bool = False
) -> DataFrame:
    """Read ``<table>.csv`` (a file or directory) with its declared schema. NaN and empty strings become null.

    Columns are matched by name. With ``add_ids``, plain exports may omit the ID and ``received_at`` columns: each
    row then gets a unique generated ID, and ``received_at`` defaults to the event time.
    """
    path = f"{folder}/{table}.csv"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Source file for {table} is missing: {path}")
    schema = TABLE_SCHEMAS[table]
    header = spark.read.options(**_READ_OPTIONS).csv(path).columns
    renames = {
        name: _COLUMN_ALIASES[name]
        for name in header
        if name in _COLUMN_ALIASES and _COLUMN_ALIASES[name] not in header
    }
    column_types = {
        name: schema.get(renames.get(name, name), "string") for name in header
    }
    numeric_columns = {
        name: _parse_number(name, dtype)
        for name, dtype in column_types.items()
        if dtype in ("double", "int")
    }
    typed_df = read_csv(
        spark, path, column_types | dict.fromkeys(numeric_columns, "string")
    ).withColumns(numeric_columns)
    df = nan_to_null(typed_df.withColumnsRenamed(renames))
    if add_ids:
        df = _with_ids(df, next(iter(schema)), schema)
    missing_columns = [name for name in schema if name not in df.columns]
    if missing_columns:
        raise SchemaError(
            f"Source file {path} lacks the columns {', '.join(missing_columns)}"
        )
    return df.select(*schema)


def _parse_number(name: str, dtype: str) -> Column:
    """Parse numbers exported by other tools. Spark's CSV reader rejects "nan", and "3.0" in an integer column."""
    value_expr = name if dtype == "double" else rf"regexp_replace({name}, r'\.0+$', '')"
    error_expr = f"raise_error(concat('Column {name} holds no {dtype}: ', {name}))"
    return F.expr(
        f"IF({name} IS NULL, NULL, coalesce(try_cast({value_expr} AS {dtype}), {error_expr}))"
    )


def _with_ids(df: DataFrame, id_column: str, schema: dict[str, str]) -> DataFrame:
    if id_column not in df.columns:
        # IDs depend on row position in the files, so a retried task generates the same IDs.
        df = df.withColumn(
            id_column, F.monotonically_increasing_id().cast(schema[id_column])
        )
    if "received_at" not in df.columns and "ts" in df.columns:
        df = df.withColumn("received_at", F.col("ts"))
    return df
