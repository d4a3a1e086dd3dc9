"""Ingest raw files into typed tables and validate the tables before a run."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.analytics.quality import CHECKS, build_quality_report
from hazardline.functions.messages import parse_messages, score_messages
from hazardline.functions.sensor_lines import LINE_FIELDS, parse_sensor_lines
from hazardline.schemas import TABLE_SCHEMAS
from hazardline.session import run_concurrently
from hazardline.sources.csv_files import read_source_csv, write_csv
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Release, Workspace

CSV_TABLES = (
    "sensor_data",
    "worker_location",
    "maintenance_logs",
    "work_permits",
    "incident_logs",
)


def export_csv(sources: Sources, csv_folder: str) -> None:
    """Export the five main tables to new CSV folders that round-trip losslessly through ``load_csv``."""
    exports = [
        partial(write_csv, sources.read(table), f"{csv_folder}/{table}.csv")
        for table in CSV_TABLES
    ]
    run_concurrently(sources.spark, *exports)


def load_csv(csv_folder: str, workspace: Workspace, add_ids: bool = False) -> Sources:
    """Load the five CSV sources into typed tables, atomically replacing the previous set."""
    with workspace.release("sources").publish() as folder:
        target = Sources(workspace.spark, folder)

        def load_table(table: str) -> None:
            read_source_csv(workspace.spark, csv_folder, table, add_ids).write.parquet(
                target.path(table)
            )

        run_concurrently(
            workspace.spark, *(partial(load_table, table) for table in CSV_TABLES)
        )
    return target


def profile_columns(sources: Sources) -> DataFrame:
    """Compute row, null and exact distinct counts and total text length per column of the five main tables."""
    return reduce(
        DataFrame.union,
        (_profile_table(sources.read(table), table) for table in CSV_TABLES),
    )


def ingest_sensor_lines(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Write valid logger lines as readings and quarantine the rest, overwriting any previous load.

    Returns the outcome of every line, read back from the accepted and quarantine partitions.
    """
    parsed = parse_sensor_lines(lines)
    written_df = _write_by_outcome(
        parsed, "status = 'accepted'", "line_text", workspace.release("logger_lines")
    )
    return written_df.select("line_id", "file_name", "status", *LINE_FIELDS)


def ingest_messages(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Deduplicate gateway messages, write their rule-based scores and quarantine rejected payloads."""
    scored = score_messages(
        parse_messages(messages.select("message_id", "payload").distinct())
    )
    return _write_by_outcome(
        scored, "accepted", "payload", workspace.release("messages")
    ).drop("payload", "outcome")


def validate_sources(sources: Sources, workspace: Workspace) -> DataFrame:
    """Validate the sources against their declared schemas, then write and return the data quality report."""
    sources.check(*CHECKS, "plant_zones")
    report = build_quality_report(
        {table: sources.read(table) for table in CHECKS}, sources.read("plant_zones")
    )
    return workspace.table("source_quality").replace(report).read()


def _write_by_outcome(
    parsed: DataFrame, accept_condition: str, raw_column: str, release: Release
) -> DataFrame:
    """Fill the tables ``outcome=accepted`` and, with the raw text, ``outcome=quarantine`` in one pass."""
    routed = parsed.withColumns(
        {
            raw_column: F.expr(f"IF({accept_condition}, NULL, {raw_column})"),
            "outcome": F.expr(f"IF({accept_condition}, 'accepted', 'quarantine')"),
        }
    )
    with release.publish() as folder:
        routed.write.partitionBy("outcome").parquet(folder)
    return release.spark.read.schema(routed.schema).parquet(folder)


def _profile_table(df: DataFrame, table: str) -> DataFrame:
    columns = TABLE_SCHEMAS[table]
    dtypes = list(dict.fromkeys(columns.values()))
    # Unpivot into one value column per data type so that a single aggregation profiles all columns.
    stack_args = ", ".join(
        f"{index}, "
        + ", ".join(
            name if dtype == column_dtype else f"CAST(NULL AS {dtype})"
            for dtype in dtypes
        )
        for index, (name, column_dtype) in enumerate(columns.items())
    )
    stacked_columns = ["place", *(f"{dtype}_value" for dtype in dtypes)]
    is_missing = " AND ".join(f"{column} IS NULL" for column in stacked_columns[1:])
    string_indices = [
        index for index, dtype in enumerate(columns.values()) if dtype == "string"
    ]
    return (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS ({', '.join(stacked_columns)})"
        )
        .groupBy(*stacked_columns)
        .agg(F.expr("count(*) AS size"))
        .groupBy("place")
        .agg(
            F.expr("sum(size) AS row_count"),
            F.expr(f"sum(IF({is_missing}, size, 0)) AS missing_count"),
            F.expr(f"count_if(NOT ({is_missing})) AS distinct_count"),
            F.expr("sum(size * length(string_value)) AS text_length"),
        )
        .join(
            df.sparkSession.range(0, len(columns), 1, 1).selectExpr("int(id) AS place"),
            "place",
            "right",
        )
        .fillna(0)
        .select(
            F.lit(table).alias("table_name"),
            F.get(F.lit(list(columns)), "place").alias("column_name"),
            "row_count",
            "missing_count",
            "distinct_count",
            F.when(F.col("place").isin(string_indices), F.col("text_length")).alias(
                "text_length"
            ),
        )
    )
