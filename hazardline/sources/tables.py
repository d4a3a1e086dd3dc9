"""Read the plant's raw tables with their declared schemas."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazardline.schemas import TABLE_SCHEMAS, SchemaError, to_ddl
from hazardline.session import run_concurrently
from hazardline.sources import files


@dataclass(frozen=True)
class Sources:
    """Reader for the raw tables in ``folder``, each stored as a ``<table>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            self.path(table)
        )

    def check(self, *tables: str) -> None:
        """Raise if a table is missing or does not match its declared schema. Extra columns are allowed."""
        run_concurrently(
            self.spark, *(partial(self._check_table, table) for table in tables)
        )

    def _check_table(self, table: str) -> None:
        path = self.path(table)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"Source table {table} is missing: {path}")
        actual_types = dict(self.spark.read.parquet(path).dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
            for name, expected_type in TABLE_SCHEMAS[table].items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaError(f"Source table {table}: " + "; ".join(mismatches))
