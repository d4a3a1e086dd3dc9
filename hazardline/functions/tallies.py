"""Weighted aggregations, where ``copies`` is the number of identical rows that each row represents."""

from pyspark.sql import DataFrame


def with_copies(df: DataFrame) -> DataFrame:
    """Add a ``copies`` column set to 1 unless it already exists."""
    return df if "copies" in df.columns else df.selectExpr("*", "1L AS copies")


def count_if_expr(condition: str = "true") -> str:
    """Return a SQL expression for the weighted count of rows matching ``condition``."""
    return f"coalesce(sum(IF({condition}, copies, 0)), 0)"


def mean(column: str) -> str:
    """Return a SQL expression for the weighted mean of a column's non-null values."""
    return (
        f"try_divide(sum({column} * copies), {count_if_expr(f'{column} IS NOT NULL')})"
    )
